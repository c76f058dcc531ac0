WITH deliveries AS (
    SELECT 'yellow' AS taxi_type, * FROM yellow_trips
    UNION ALL BY NAME SELECT 'yellow' AS taxi_type, * FROM late_yellow_file
    UNION ALL BY NAME SELECT 'green' AS taxi_type, * FROM green_trips
    UNION ALL BY NAME SELECT 'green' AS taxi_type, * FROM late_green_file
), cells AS MATERIALIZED (
    SELECT * REPLACE (if(isfinite(value), value, NULL) AS value)
    FROM (
        SELECT taxi_type, date_trunc('month', file_month)::DATE AS file_month,
               unnest(['passenger_count', 'payment_type', 'pulocationid']) AS field,
               unnest([passenger_count, payment_type, pulocationid]::DOUBLE[]) AS value
        FROM deliveries)
), files AS (
    SELECT taxi_type, file_month, field, count(*) AS row_count,
           count(*) - count(value) AS missing_rows,
           lag(file_month) OVER w AS previous_month, lag(count(*)) OVER w AS previous_rows
    FROM cells
    GROUP BY taxi_type, file_month, field
    WINDOW w AS (PARTITION BY taxi_type, field ORDER BY file_month)
), differences AS (
    SELECT files.*, count_if(cells.file_month = files.file_month) AS now,
           count_if(cells.file_month < files.file_month) AS earlier, value
    FROM files JOIN cells USING (taxi_type, field)
    WHERE cells.file_month IN (files.file_month, previous_month)
    GROUP BY ALL
)
SELECT taxi_type, file_month, field, row_count, missing_rows, previous_month,
       sum(abs(now / row_count - earlier / previous_rows)) / 2 AS drift
FROM differences
GROUP BY ALL
