-- uses: classified_trips, dim_taxi_type
SELECT *, rows_in - rows_out AS rows_removed,
       if(rows_in = 0, 0, 100 * rows_out / rows_in) AS pct_kept
FROM (SELECT taxi_type AS dataset, count(rule_no) AS rows_in,
             count(*) FILTER (rule_no = 0) AS rows_out
      FROM dim_taxi_type LEFT JOIN classified_trips USING (taxi_type)
      GROUP BY taxi_type
      UNION ALL SELECT 'weather', count(*), count(*) FROM weather_daily
      UNION ALL SELECT 'holidays', count(*), count(*) FROM holidays)
