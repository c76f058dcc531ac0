-- uses: clean_trips, dim_weather, dim_time
SELECT taxi_type, trip_date, trip_distance, duration_minutes::DOUBLE AS duration_minutes,
       coalesce(temp_mean_c, 0) AS temp_mean_c, is_rainy::INT AS is_rainy,
       is_snowy::INT AS is_snowy, is_holiday::INT AS is_holiday, is_weekend::INT AS is_weekend,
       total_amount
FROM dim_weather JOIN dim_time USING (date) JOIN clean_trips ON trip_date = date
WHERE duration_minutes <= 120
