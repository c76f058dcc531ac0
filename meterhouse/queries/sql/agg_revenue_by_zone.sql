-- uses: exact_trips, dim_location
SELECT dim_location.*, count(*) AS total_trips,
       (sum(revenue) + 5000) // 10000 / 100 AS total_revenue,
       (sum(revenue) // count(*) + 5000) // 10000 / 100 AS avg_revenue_per_trip,
       (sum(fare) + 5000) // 10000 / 100 AS total_fare,
       (sum(tip) + 5000) // 10000 / 100 AS total_tip,
       (sum(distance) // count(*) + 5000) // 10000 / 100 AS avg_distance_miles,
       (sum(duration) // count(*) + 5000) // 10000 / 100 AS avg_duration_min,
       count(*) FILTER (taxi_type = 'yellow') AS yellow_trips,
       count(*) FILTER (taxi_type = 'green') AS green_trips,
       (sum(revenue) FILTER (taxi_type = 'yellow') + 5000) // 10000 / 100 AS yellow_revenue,
       (sum(revenue) FILTER (taxi_type = 'green') + 5000) // 10000 / 100 AS green_revenue
FROM exact_trips JOIN dim_location ON location_id = pulocationid
GROUP BY ALL
