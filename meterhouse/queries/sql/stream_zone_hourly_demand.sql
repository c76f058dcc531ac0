-- uses: stream_clean_trips, dim_location
SELECT pulocationid AS location_id, date_trunc('hour', pickup_datetime) AS hour_start, borough,
       count(*) AS total_trips, sum(total_amount::DECIMAL(38, 6))::DOUBLE AS total_revenue
FROM stream_clean_trips LEFT JOIN dim_location ON dim_location.location_id = pulocationid
GROUP BY 1, 2, 3
