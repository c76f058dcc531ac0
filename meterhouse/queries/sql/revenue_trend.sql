-- uses: agg_revenue_daily
SELECT today.trip_date, today.total_revenue,
       count(*) FILTER (today.trip_date - past.trip_date < 7)::INT AS days_in_week,
       avg(past.total_revenue) FILTER (today.trip_date - past.trip_date < 7) AS avg_revenue_7d,
       today.total_revenue
           / nullif(max(past.total_revenue) FILTER (today.trip_date - past.trip_date = 7), 0)
           AS week_ratio,
       round(sum(past.total_revenue), 2) AS revenue_to_date
FROM agg_revenue_daily AS today JOIN agg_revenue_daily AS past ON past.trip_date <= today.trip_date
GROUP BY today.trip_date, today.total_revenue
