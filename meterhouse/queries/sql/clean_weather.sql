SELECT weather_date, coalesce(mean, median(mean) OVER ()) AS temp_mean_c,
       high AS temp_max_c, low AS temp_min_c, coalesce(rain, 0) AS precipitation_mm, weathercode,
       if(rain > 1, 1, 0) AS is_rainy,
       if(weathercode IN (71, 73, 75, 77, 85, 86), 1, 0) AS is_snowy
FROM (SELECT weather_date, weathercode,
             if(isnan(temp_mean_c), NULL, temp_mean_c) AS mean,
             if(isnan(temp_max_c), NULL, temp_max_c) AS high,
             if(isnan(temp_min_c), NULL, temp_min_c) AS low,
             if(isnan(precipitation_mm), NULL, precipitation_mm) AS rain
      FROM weather_daily)
