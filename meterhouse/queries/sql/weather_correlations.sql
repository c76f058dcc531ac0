-- uses: agg_weather_vs_trips
WITH pairs AS (
    SELECT factor, unnest(['total_trips', 'total_revenue', 'avg_duration_min']) AS measure
    FROM (SELECT unnest(['temp_mean_c', 'precipitation']) AS factor)
), points AS (
    SELECT factor, measure, if(factor = 'temp_mean_c', temp_mean_c, precipitation) AS x,
           CASE measure WHEN 'total_trips' THEN total_trips
                        WHEN 'total_revenue' THEN total_revenue
                        ELSE avg_duration_min
           END AS y
    FROM pairs LEFT JOIN agg_weather_vs_trips ON total_trips > 0
)
SELECT factor, measure, count(x) AS days,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM pairs LEFT JOIN (FROM points WHERE isfinite(x) AND isfinite(y)) USING (factor, measure)
GROUP BY factor, measure
