-- uses: classified_trips, dim_taxi_type
SELECT taxi_type, steps.rule_no::INT AS rule_no,
       ['dropoff after pickup', 'pickup from 2025-01-01 and before 2026-01-01', 'fare at least 3',
        'fare at most 500', 'total above 0', 'distance above 0', 'distance at most 100',
        'both zones between 1 and 263', 'passengers between 1 and 6',
        'minutes between 1 and 480'][steps.rule_no] AS rule_label,
       count(*) FILTER (trips.rule_no = 0 OR trips.rule_no >= steps.rule_no) AS rows_before,
       count(*) FILTER (trips.rule_no = steps.rule_no) AS rows_removed,
       rows_before - rows_removed AS rows_after,
       if(rows_before = 0, 0, 100 * rows_removed / rows_before) AS pct_removed
FROM (SELECT taxi_type, unnest(range(1, 11)) AS rule_no FROM dim_taxi_type) AS steps
LEFT JOIN classified_trips AS trips USING (taxi_type)
GROUP BY taxi_type, steps.rule_no
