-- uses: daily_revenue_features
SELECT count(*) AS days, avg(total_revenue) AS mean_revenue,
       stddev_samp(total_revenue) AS std_revenue,
       min(total_revenue) AS min_revenue, max(total_revenue) AS max_revenue
FROM daily_revenue_features
