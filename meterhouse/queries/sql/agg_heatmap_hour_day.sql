-- uses: exact_trips
SELECT day_of_week, pickup_hour, dayname(trip_date) AS day_name,
       day_of_week IN (0, 6) AS is_weekend, count(*) AS total_trips,
       (sum(revenue) + 5000) // 10000 / 100 AS total_revenue,
       (sum(revenue) // count(*) + 5000) // 10000 / 100 AS avg_revenue_per_trip,
       (sum(distance) // count(*) + 5000) // 10000 / 100 AS avg_distance_miles,
       (sum(duration) // count(*) + 5000) // 10000 / 100 AS avg_duration_min,
       count(*) FILTER (taxi_type = 'yellow') AS yellow_trips,
       count(*) FILTER (taxi_type = 'green') AS green_trips
FROM exact_trips
GROUP BY ALL
