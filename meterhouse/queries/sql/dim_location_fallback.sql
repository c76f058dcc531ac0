-- uses: clean_trips
SELECT location_id, 'Unknown' AS borough, 'Zone ' || location_id AS zone_name,
       'Unknown' AS service_zone, count(pulocationid) AS pickup_trips
FROM range(1, 264) AS ids(location_id) LEFT JOIN clean_trips ON pulocationid = location_id
GROUP BY location_id
