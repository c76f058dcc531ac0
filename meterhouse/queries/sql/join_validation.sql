-- uses: clean_trips, dim_location, dim_time, dim_weather, dim_taxi_type
SELECT dimension, count(matched) AS fact_rows, count(*) FILTER (matched) AS matched_rows,
       count(*) FILTER (NOT matched) AS orphan_rows,
       count(DISTINCT key) FILTER (NOT matched) AS orphan_keys
FROM (SELECT unnest(['dim_location', 'dim_time', 'dim_weather', 'dim_taxi_type']) AS dimension)
LEFT JOIN (
    SELECT 'dim_location' AS dimension, pulocationid::TEXT AS key,
           pulocationid IN (SELECT location_id FROM dim_location) AS matched
    FROM clean_trips
    UNION ALL
    SELECT 'dim_time', trip_date::TEXT, trip_date IN (SELECT date FROM dim_time) FROM clean_trips
    UNION ALL
    SELECT 'dim_weather', trip_date::TEXT, trip_date IN (SELECT date FROM dim_weather)
    FROM clean_trips
    UNION ALL
    SELECT 'dim_taxi_type', taxi_type, taxi_type IN (SELECT taxi_type FROM dim_taxi_type)
    FROM clean_trips
) USING (dimension)
GROUP BY dimension
