-- uses: clean_trips
SELECT taxi_type, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days
FROM (
    SELECT *, day - (row_number() OVER (PARTITION BY taxi_type ORDER BY day))::INT AS run
    FROM (
        SELECT unnest(['yellow', 'green']) AS taxi_type, day::DATE AS day
        FROM (
            SELECT unnest(generate_series(min(trip_date), max(trip_date), INTERVAL 1 DAY)) AS day
            FROM clean_trips)
        EXCEPT
        SELECT taxi_type, trip_date FROM clean_trips))
GROUP BY taxi_type, run
