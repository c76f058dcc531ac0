-- uses: exact_trips, dim_location
SELECT origin.borough AS pickup_borough, destination.borough AS dropoff_borough,
       count(*) AS total_trips, sum(revenue) / 1e6 AS total_revenue,
       avg(trip_distance) AS avg_distance,
       total_trips / sum(total_trips) OVER (PARTITION BY origin.borough) AS share_of_pickups
FROM exact_trips
LEFT JOIN dim_location AS origin ON origin.location_id = pulocationid
LEFT JOIN dim_location AS destination ON destination.location_id = dolocationid
GROUP BY origin.borough, destination.borough
