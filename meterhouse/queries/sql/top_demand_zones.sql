-- uses: clean_trips, dim_location
SELECT row_number() OVER (ORDER BY count(*) DESC, zone_name, borough)::INT AS demand_rank,
       zone_name, borough, count(*) AS total_trips, avg(total_amount) AS avg_revenue_per_trip,
       stddev_samp(total_amount) AS std_revenue_per_trip
FROM clean_trips JOIN dim_location ON location_id = pulocationid
GROUP BY zone_name, borough
QUALIFY demand_rank <= 5
