-- Cleaned trips with their measures in whole millionths, so that sums are exact. Such a sum s over
-- n trips gives the mean, rounded half up to two decimals, as (s // n + 5000) // 10000 / 100.
-- uses: clean_trips
SELECT *,
       (total_amount * 1e6)::HUGEINT AS revenue, (fare_amount * 1e6)::HUGEINT AS fare,
       (tip_amount * 1e6)::HUGEINT AS tip, (trip_distance * 1e6)::HUGEINT AS distance,
       (duration_minutes * 1e6)::HUGEINT AS duration, (passenger_count * 1e6)::HUGEINT AS riders
FROM clean_trips
