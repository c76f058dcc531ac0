-- uses: typical_trips, dim_taxi_type
WITH requests AS (
    SELECT request_id, locationid AS location_id, coalesce(temp_mean_c, 18)::DOUBLE AS temp_mean_c,
           translate(trim(COLUMNS('taxi_choice|day_type|weather'), ' '),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS "\0"
    FROM price_requests
)
SELECT request_id, taxi_type, location_id, avg_distance AS trip_distance,
       avg_duration AS duration_minutes, temp_mean_c,
       (weather = 'rainy')::INT AS is_rainy, (weather = 'snowy')::INT AS is_snowy,
       (day_type = 'holiday')::INT AS is_holiday, (day_type = 'weekend')::INT AS is_weekend
FROM requests
JOIN dim_taxi_type ON replace(taxi_choice, ' cab', '') IN (taxi_type, 'all')
LEFT JOIN typical_trips USING (taxi_type, location_id)
WHERE day_type IN ('weekday', 'weekend', 'holiday') AND weather IN ('clear', 'rainy', 'snowy')
