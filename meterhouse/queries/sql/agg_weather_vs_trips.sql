-- uses: exact_trips, dim_weather
SELECT date, weather_category, is_rainy, is_snowy, temp_mean_c, precipitation, weathercode,
       count(trip_date) AS total_trips,
       (sum(revenue) + 5000) // 10000 / 100 AS total_revenue,
       (sum(revenue) // count(*) + 5000) // 10000 / 100 AS avg_revenue_per_trip,
       (sum(distance) // count(*) + 5000) // 10000 / 100 AS avg_distance_miles,
       (sum(duration) // count(*) + 5000) // 10000 / 100 AS avg_duration_min,
       (sum(riders) // count(*) + 5000) // 10000 / 100 AS avg_passengers,
       (sum(tip) // count(*) + 5000) // 10000 / 100 AS avg_tip,
       count(*) FILTER (taxi_type = 'yellow') AS yellow_trips,
       count(*) FILTER (taxi_type = 'green') AS green_trips
FROM dim_weather LEFT JOIN exact_trips ON trip_date = date
GROUP BY ALL
