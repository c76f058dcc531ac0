-- uses: classified_trips
SELECT taxi_type, date_trunc('month', file_month)::DATE AS file_month,
       date_diff('month', pickup_datetime::DATE, file_month)::INT AS months_late,
       count(*) AS row_count, count(*) FILTER (rule_no = 0) AS clean_rows,
       sum(if(rule_no = 0, total_amount, 0)::DECIMAL(38, 6))::DOUBLE AS clean_revenue
FROM classified_trips
GROUP BY 1, 2, 3
