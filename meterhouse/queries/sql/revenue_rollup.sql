-- uses: exact_trips, dim_location
SELECT grouping(taxi_type, month, borough)::INT AS rollup_level, taxi_type, month, borough,
       count(*) AS total_trips, sum(revenue) / 1e6 AS total_revenue, sum(tip) / 1e6 AS total_tip
FROM (SELECT *, month(trip_date)::INT AS month FROM exact_trips)
LEFT JOIN dim_location ON location_id = pulocationid
GROUP BY CUBE (taxi_type, month, borough)
HAVING count(*) > 0
