-- uses: clean_trips
SELECT taxi_type, location_id, count(*) FILTER (is_pickup) AS pickups,
       count(*) FILTER (NOT is_pickup) AS dropoffs, dropoffs - pickups AS net_arrivals,
       net_arrivals / count(*) AS imbalance
FROM (SELECT taxi_type, unnest([pulocationid, dolocationid]) AS location_id,
             unnest([true, false]) AS is_pickup
      FROM clean_trips)
GROUP BY taxi_type, location_id
