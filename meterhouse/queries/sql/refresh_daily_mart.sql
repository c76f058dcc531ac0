-- uses: agg_revenue_daily, classified_trips
SELECT *
FROM agg_revenue_daily
JOIN (SELECT pickup_datetime::DATE AS trip_date,
             CASE WHEN min(file_month) >= DATE '2025-10-01' THEN 'inserted'
                  WHEN max(file_month) >= DATE '2025-10-01' THEN 'updated'
                  ELSE 'kept'
             END AS change_type
      FROM classified_trips
      WHERE rule_no = 0
      GROUP BY 1) USING (trip_date)
