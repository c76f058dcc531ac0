-- uses: raw_trips
SELECT taxi_type || '_tripdata_' || strftime(file_month, '%Y-%m') || '.parquet' AS file_name,
       taxi_type, if(file_month < DATE '2025-07-01', 1, 2) AS landed_in_run, count(*) AS row_count,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM raw_trips
GROUP BY ALL
