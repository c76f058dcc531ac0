-- uses: agg_revenue_daily
SELECT selection, strftime(trip_date, '%Y-%m') AS period, year, month,
       round(sum(if_complete), 2) AS revenue,
       round(sum(coalesce(in_any_case, 0)), 2) AS revenue_all_days
FROM (SELECT trip_date, year, month, unnest(['all', 'yellow', 'green']) AS selection,
             unnest([yellow_revenue + green_revenue, yellow_revenue, green_revenue]) AS if_complete,
             unnest([list_sum([yellow_revenue, green_revenue]), yellow_revenue, green_revenue])
                 AS in_any_case
      FROM agg_revenue_daily)
GROUP BY ALL
