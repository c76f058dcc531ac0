-- Every trip with the first of rules 1 to 8 that it breaks, or null.
-- uses: finite_trips
SELECT *,
       CASE WHEN (dropoff_datetime > pickup_datetime) IS NOT TRUE THEN 1
            WHEN (year(pickup_datetime) = 2025) IS NOT TRUE THEN 2
            WHEN (fare_amount >= 3) IS NOT TRUE THEN 3
            WHEN (fare_amount <= 500) IS NOT TRUE THEN 4
            WHEN (total_amount > 0) IS NOT TRUE THEN 5
            WHEN (trip_distance > 0) IS NOT TRUE THEN 6
            WHEN (trip_distance <= 100) IS NOT TRUE THEN 7
            WHEN (pulocationid BETWEEN 1 AND 263) IS NOT TRUE THEN 8
            WHEN (dolocationid BETWEEN 1 AND 263) IS NOT TRUE THEN 8
       END AS early_rule_no
FROM finite_trips
