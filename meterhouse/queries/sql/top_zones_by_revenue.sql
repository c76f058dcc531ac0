-- uses: selected_trips, dim_location
SELECT selection, row_number() OVER ranking::INT AS revenue_rank, zone_name, borough,
       sum(revenue) / 1e6 AS total_revenue, count(*) AS total_trips
FROM selected_trips JOIN dim_location ON location_id = pulocationid
GROUP BY selection, zone_name, borough
WINDOW ranking AS (PARTITION BY selection ORDER BY sum(revenue) DESC, zone_name, borough)
QUALIFY revenue_rank <= 10
