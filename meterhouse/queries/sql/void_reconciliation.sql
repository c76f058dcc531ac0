-- uses: finite_trips, clean_trips
WITH records AS (
    SELECT taxi_type, pickup_datetime, dropoff_datetime, pulocationid, dolocationid, trip_distance,
           fare_amount, total_amount, false AS is_void
    FROM clean_trips
    UNION ALL
    SELECT taxi_type, pickup_datetime, dropoff_datetime, pulocationid, dolocationid, trip_distance,
           -fare_amount, -total_amount, true
    FROM finite_trips
    WHERE fare_amount < 0 AND total_amount < 0
), identities AS (
    SELECT * EXCLUDE (is_void), count_if(NOT is_void) AS trips, count_if(is_void) AS voids
    FROM records
    GROUP BY ALL
)
SELECT taxi_type, pickup_datetime::DATE AS trip_date, sum(trips)::BIGINT AS total_trips,
       sum(least(trips, voids))::BIGINT AS voided_trips,
       sum(greatest(voids - trips, 0))::BIGINT AS unmatched_voids,
       sum(total_amount * trips) AS gross_revenue,
       sum(total_amount * least(trips, voids)) AS voided_revenue,
       sum(total_amount * greatest(trips - voids, 0)) AS net_revenue
FROM identities
GROUP BY ALL
