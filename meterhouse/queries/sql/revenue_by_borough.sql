-- uses: selected_trips, dim_location
SELECT selection, borough, sum(revenue) / 1e6 AS total_revenue,
       row_number() OVER (PARTITION BY selection ORDER BY sum(revenue) DESC, borough)::INT
           AS revenue_rank
FROM selected_trips JOIN dim_location ON location_id = pulocationid
GROUP BY selection, borough
