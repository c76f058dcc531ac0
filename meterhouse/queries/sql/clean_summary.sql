-- uses: clean_trips
SELECT taxi_type, count(*) AS row_count, min(trip_date) AS first_date, max(trip_date) AS last_date,
       min(fare_amount) AS min_fare, median(fare_amount) AS median_fare,
       max(fare_amount) AS max_fare, min(duration_minutes) AS min_duration,
       median(duration_minutes) AS median_duration, max(duration_minutes) AS max_duration
FROM clean_trips
GROUP BY taxi_type
