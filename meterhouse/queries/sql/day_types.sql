-- The day type of every date that has trips.
-- uses: dim_time
SELECT date AS trip_date,
       if(is_holiday, 'Holiday', if(is_weekend, 'Weekend', 'Weekday')) AS day_type
FROM dim_time
