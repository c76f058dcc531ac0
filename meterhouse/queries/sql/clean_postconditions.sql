-- uses: finite_trips, clean_trips, dim_taxi_type
SELECT taxi_type, stage,
       min(fare_amount) AS min_fare, max(fare_amount) AS max_fare, min(total_amount) AS min_total,
       min(tip_amount) AS min_tip, min(trip_distance) AS min_distance,
       count(*) FILTER (year(pickup_datetime) != 2025) AS bad_period,
       count(*) FILTER (duration_minutes NOT BETWEEN 1 AND 480) AS bad_duration,
       count(*) FILTER (passengers NOT BETWEEN 1 AND 6) AS bad_passengers,
       (min_fare >= 3 AND max_fare <= 500 AND min_total > 0 AND min_tip >= 0 AND min_distance > 0
        AND bad_period + bad_duration + bad_passengers = 0) IS NOT FALSE AS passed
FROM (SELECT taxi_type, unnest(['raw', 'clean']) AS stage FROM dim_taxi_type)
LEFT JOIN (SELECT *, 'raw' AS stage FROM finite_trips
           UNION ALL BY NAME
           SELECT *, 'clean' AS stage, passenger_count AS passengers FROM clean_trips)
     USING (taxi_type, stage)
GROUP BY taxi_type, stage
