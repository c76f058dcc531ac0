-- uses: exact_trips, dim_taxi_type
SELECT taxi_type, description AS taxi_label,
       (sum(revenue) // count(*) + 5000) // 10000 / 100 AS avg_revenue_per_trip,
       (sum(distance) // count(*) + 5000) // 10000 / 100 AS avg_distance
FROM exact_trips JOIN dim_taxi_type USING (taxi_type)
GROUP BY ALL
