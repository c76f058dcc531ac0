-- uses: clean_trips, day_types, dim_weather
SELECT *,
       avg_daily_trips / max(if(weather_category = 'Clear', avg_daily_trips, NULL))
                         OVER (PARTITION BY day_type) AS trips_vs_clear
FROM (SELECT day_type, weather_category, count(DISTINCT trip_date) AS days,
             count(*) / days AS avg_daily_trips, sum(total_amount) / days AS avg_daily_revenue,
             avg(duration_minutes) AS avg_duration_min
      FROM clean_trips JOIN day_types USING (trip_date) JOIN dim_weather ON date = trip_date
      GROUP BY day_type, weather_category)
