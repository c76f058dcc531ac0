-- Mean distance and duration of the trips of at most two hours, per taxi type and pickup zone.
-- uses: clean_trips
SELECT taxi_type, pulocationid AS location_id,
       avg(trip_distance) AS avg_distance, avg(duration_minutes) AS avg_duration
FROM clean_trips
WHERE duration_minutes <= 120
GROUP BY ALL
