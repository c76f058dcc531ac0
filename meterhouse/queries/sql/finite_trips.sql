-- Raw trips with NaN and infinities as null, their rounded passenger count and their duration.
-- uses: raw_trips
SELECT * REPLACE (
           if(isfinite(trip_distance), trip_distance, NULL) AS trip_distance,
           if(isfinite(fare_amount), fare_amount, NULL) AS fare_amount,
           if(isfinite(tip_amount), tip_amount, NULL) AS tip_amount,
           if(isfinite(total_amount), total_amount, NULL) AS total_amount,
           if(isfinite(payment_type), payment_type, NULL) AS payment_type,
           if(isfinite(passenger_count), passenger_count, NULL) AS passenger_count),
       if(isfinite(passenger_count), round_even(passenger_count, 0), NULL) AS passengers,
       date_diff('minute', pickup_datetime, dropoff_datetime) AS duration_minutes
FROM raw_trips
