-- uses: clean_trips, dim_taxi_type
SELECT dim_taxi_type.*, upper(taxi_type) AS type_label, count(trip_date) AS total_trips
FROM dim_taxi_type LEFT JOIN clean_trips USING (taxi_type)
GROUP BY ALL
