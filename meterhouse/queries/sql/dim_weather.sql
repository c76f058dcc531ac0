-- uses: clean_weather
SELECT weather_date::DATE AS date, temp_mean_c, precipitation_mm AS precipitation, weathercode,
       is_rainy = 1 AS is_rainy, is_snowy = 1 AS is_snowy,
       CASE WHEN clean_weather.is_snowy = 1 THEN 'Snowy'
            WHEN clean_weather.is_rainy = 1 THEN 'Rainy'
            WHEN weathercode IN (1, 2, 3, 45, 48) THEN 'Cloudy'
            ELSE 'Clear'
       END AS weather_category
FROM clean_weather
QUALIFY row_number() OVER (PARTITION BY weather_date::DATE ORDER BY weather_date) = 1
