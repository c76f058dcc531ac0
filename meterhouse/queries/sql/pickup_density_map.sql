-- uses: selected_trips, zone_centroids, dim_location
SELECT selection, shape_id, location_id, count(*) AS total_trips, lat, lon, zone_name, borough
FROM selected_trips
JOIN zone_centroids ON location_id = pulocationid
LEFT JOIN dim_location USING (location_id)
GROUP BY ALL
