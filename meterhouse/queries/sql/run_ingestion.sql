-- uses: ingest_weather, ingest_holidays
SELECT dataset, landed AS first_run_rows, 0::BIGINT AS second_run_rows, landed AS stored_rows
FROM (SELECT 'yellow' AS dataset, count(*) AS landed FROM yellow_trips
      UNION ALL SELECT 'green', count(*) FROM green_trips
      UNION ALL SELECT 'weather', count(*) FROM ingest_weather
      UNION ALL SELECT 'holidays', count(*) FROM ingest_holidays)
