-- uses: classified_trips
SELECT *, 100 * row_count / sum(row_count) OVER (PARTITION BY taxi_type, file_month) AS pct_of_file
FROM (SELECT taxi_type, date_trunc('month', file_month)::DATE AS file_month,
             stream_rule_no AS rule_no, count(*) AS row_count
      FROM classified_trips
      GROUP BY 1, 2, 3)
