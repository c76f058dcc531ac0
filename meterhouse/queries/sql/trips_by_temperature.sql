-- uses: selected_trips, dim_weather
SELECT selection, temp_mean_c, weather_category, count(*) AS total_trips
FROM selected_trips JOIN dim_weather ON date = trip_date
GROUP BY ALL
