-- Both fleets' trips in one layout, with no value changed.
SELECT 'yellow' AS taxi_type,
       tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       pulocationid, dolocationid, trip_distance, fare_amount, tip_amount, total_amount,
       payment_type::DOUBLE AS payment_type, passenger_count::DOUBLE AS passenger_count, file_month
FROM yellow_trips
UNION ALL
SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime,
       pulocationid, dolocationid, trip_distance, fare_amount, tip_amount, total_amount,
       payment_type, passenger_count, file_month
FROM green_trips
