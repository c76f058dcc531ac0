-- uses: exact_trips, day_types
SELECT day_type, count(DISTINCT trip_date) AS total_days, count(*) AS total_trips,
       round(total_trips / total_days) AS avg_trips_per_day,
       (sum(revenue) + 5000) // 10000 / 100 AS total_revenue,
       (sum(revenue) // total_trips + 5000) // 10000 / 100 AS avg_revenue_per_trip,
       (sum(revenue) // total_days + 5000) // 10000 / 100 AS avg_daily_revenue,
       (sum(fare) // total_trips + 5000) // 10000 / 100 AS avg_fare,
       (sum(tip) // total_trips + 5000) // 10000 / 100 AS avg_tip,
       (sum(distance) // total_trips + 5000) // 10000 / 100 AS avg_distance_miles,
       (sum(duration) // total_trips + 5000) // 10000 / 100 AS avg_duration_min,
       (sum(riders) // total_trips + 5000) // 10000 / 100 AS avg_passengers,
       count(*) FILTER (taxi_type = 'yellow') AS yellow_trips,
       count(*) FILTER (taxi_type = 'green') AS green_trips,
       (sum(revenue) FILTER (taxi_type = 'yellow') + 5000) // 10000 / 100 AS yellow_revenue,
       (sum(revenue) FILTER (taxi_type = 'green') + 5000) // 10000 / 100 AS green_revenue
FROM exact_trips JOIN day_types USING (trip_date)
GROUP BY day_type
