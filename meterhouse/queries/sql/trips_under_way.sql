-- uses: clean_trips
WITH parts AS (
    SELECT taxi_type, hour_start, greatest(pickup_datetime, hour_start) AS since,
           least(dropoff_datetime, hour_start + INTERVAL 1 HOUR) AS until
    FROM clean_trips,
         unnest(range(date_trunc('hour', pickup_datetime), dropoff_datetime, INTERVAL 1 HOUR))
             AS hours(hour_start)
), levels AS (
    SELECT *, (SELECT count(*) FROM parts other
               WHERE other.taxi_type = own.taxi_type AND other.hour_start = own.hour_start
                 AND other.since <= own.since AND own.since < other.until) AS level
    FROM parts own
)
SELECT taxi_type, hour_start, count(*) AS active_trips, max(level) AS peak_trips,
       first(since ORDER BY level DESC, since) AS peak_at,
       sum(date_diff('microsecond', since, until)) / 60e6 AS occupied_minutes
FROM levels
GROUP BY ALL
