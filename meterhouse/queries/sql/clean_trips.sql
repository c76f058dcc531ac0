-- uses: classified_trips
SELECT taxi_type, pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
       trip_distance, fare_amount, greatest(tip_amount, 0) AS tip_amount, total_amount,
       try_cast(round_even(payment_type, 0) AS INT) AS payment_type,
       coalesce(passengers, passenger_fill)::INT AS passenger_count,
       pickup_datetime::DATE AS trip_date, hour(pickup_datetime)::INT AS pickup_hour,
       dayofweek(pickup_datetime)::INT AS day_of_week, duration_minutes::INT AS duration_minutes
FROM classified_trips
WHERE rule_no = 0
