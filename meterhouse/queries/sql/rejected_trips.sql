-- uses: classified_trips
SELECT taxi_type, pickup_datetime, dropoff_datetime, pulocationid, dolocationid, trip_distance,
       fare_amount, tip_amount, total_amount, payment_type, passenger_count, file_month, rule_no
FROM classified_trips
WHERE rule_no > 0
