-- uses: run_cleaning, clean_trips, dim_location, dim_time, dim_weather, dim_taxi_type
SELECT 'raw' AS stage, dataset, rows_in AS row_count FROM run_cleaning
UNION ALL SELECT 'clean', dataset, rows_out FROM run_cleaning
UNION ALL SELECT 'warehouse', 'fact_trips', count(*) FROM clean_trips
UNION ALL SELECT 'warehouse', 'dim_location', count(*) FROM dim_location
UNION ALL SELECT 'warehouse', 'dim_time', count(*) FROM dim_time
UNION ALL SELECT 'warehouse', 'dim_weather', count(*) FROM dim_weather
UNION ALL SELECT 'warehouse', 'dim_taxi_type', count(*) FROM dim_taxi_type
