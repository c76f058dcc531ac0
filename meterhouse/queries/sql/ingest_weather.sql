-- uses: weather_reports
SELECT * EXCLUDE (response_id, position), response_id
FROM weather_reports
QUALIFY row_number() OVER (PARTITION BY weather_date ORDER BY response_id, position) = 1
