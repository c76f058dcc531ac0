-- uses: typical_trips, dim_location, zone_centroids
SELECT taxi_type, shape_id, location_id, zone_name, borough, avg_distance, avg_duration, lat, lon
FROM typical_trips JOIN dim_location USING (location_id) JOIN zone_centroids USING (location_id)
WHERE lat IS NOT NULL
