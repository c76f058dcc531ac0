-- uses: classified_trips, dim_taxi_type
SELECT taxi_type, count(rule_no) AS raw_rows,
       count(rule_no) FILTER (passengers IS NULL) AS raw_null_passengers,
       count(*) FILTER (tip_amount < 0 AND rule_no NOT BETWEEN 1 AND 5) AS negative_tips,
       coalesce(max(passenger_fill), 1)::BIGINT AS median_passengers,
       count(*) FILTER (passengers IS NULL AND rule_no NOT BETWEEN 1 AND 8) AS imputed_passengers
FROM dim_taxi_type LEFT JOIN classified_trips USING (taxi_type)
GROUP BY taxi_type
