-- uses: exact_trips, dim_time
SELECT trip_date, year, month, day_name, is_weekend, is_holiday, count(*) AS total_trips,
       (sum(revenue) + 5000) // 10000 / 100 AS total_revenue,
       (sum(revenue) // count(*) + 5000) // 10000 / 100 AS avg_revenue_per_trip,
       (sum(fare) + 5000) // 10000 / 100 AS total_fare,
       (sum(tip) + 5000) // 10000 / 100 AS total_tip,
       (sum(tip) // count(*) + 5000) // 10000 / 100 AS avg_tip,
       count(*) FILTER (taxi_type = 'yellow') AS yellow_trips,
       (sum(revenue) FILTER (taxi_type = 'yellow') + 5000) // 10000 / 100 AS yellow_revenue,
       count(*) FILTER (taxi_type = 'green') AS green_trips,
       (sum(revenue) FILTER (taxi_type = 'green') + 5000) // 10000 / 100 AS green_revenue
FROM exact_trips JOIN dim_time ON date = trip_date
GROUP BY ALL
