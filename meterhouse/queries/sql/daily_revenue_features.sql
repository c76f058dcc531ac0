-- uses: agg_revenue_daily, dim_weather
SELECT trip_date,
       round(sin(2 * pi() * month / 12), 12) AS month_sin,
       round(cos(2 * pi() * month / 12), 12) AS month_cos,
       round(sin(2 * pi() * dayofweek(trip_date) / 7), 12) AS day_of_week_sin,
       round(cos(2 * pi() * dayofweek(trip_date) / 7), 12) AS day_of_week_cos,
       is_weekend::INT AS is_weekend, is_holiday::INT AS is_holiday, temp_mean_c, precipitation,
       is_rainy::INT AS is_rainy, is_snowy::INT AS is_snowy, total_revenue
FROM agg_revenue_daily JOIN dim_weather ON date = trip_date
WHERE temp_mean_c IS NOT NULL
