-- uses: weather_reports
SELECT * EXCLUDE (response_id, position),
       if(weather_date IN (SELECT weather_date FROM weather_daily), 'updated', 'inserted')
           AS action,
       response_id
FROM weather_reports
QUALIFY row_number() OVER (PARTITION BY weather_date ORDER BY response_id DESC, position DESC) = 1
UNION ALL BY NAME
SELECT *, 'kept' AS action FROM weather_daily ANTI JOIN weather_reports USING (weather_date)
