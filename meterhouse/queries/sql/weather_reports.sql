-- Every valid day of every usable answer of the weather feed.
WITH answers AS (
    SELECT response_id,
           document -> '$.daily.time[*]' AS days,
           document -> '$.daily.temperature_2m_mean[*]' AS means,
           document -> '$.daily.temperature_2m_max[*]' AS highs,
           document -> '$.daily.temperature_2m_min[*]' AS lows,
           document -> '$.daily.precipitation_sum[*]' AS rain,
           document -> '$.daily.weathercode[*]' AS codes
    FROM (SELECT *, if(json_valid(body), body, NULL)::JSON AS document FROM weather_responses)
    WHERE http_status = 200
), positions AS (
    SELECT response_id, generate_subscripts(days, 1) AS position, unnest(days) ->> '$' AS day,
           unnest(means)::DOUBLE AS temp_mean_c, unnest(highs)::DOUBLE AS temp_max_c,
           unnest(lows)::DOUBLE AS temp_min_c, unnest(rain)::DOUBLE AS precipitation_mm,
           unnest(codes)::INT AS weathercode
    FROM answers
    WHERE len(list_distinct([len(a) FOR a IN [days, means, highs, lows, rain, codes]])) = 1
      AND len([x FOR x IN flatten([means, highs, lows, rain, codes])
               IF json_type(x) NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')]) = 0
      AND len([x FOR x IN codes IF try_cast(x AS DOUBLE) % 1 != 0]) = 0
)
SELECT try_cast(day AS DATE)::TIMESTAMP AS weather_date, * EXCLUDE (day)
FROM positions
WHERE regexp_full_match(day, '\d{4}-\d{2}-\d{2}') AND weather_date IS NOT NULL
