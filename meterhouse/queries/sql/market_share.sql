-- uses: agg_revenue_daily
SELECT taxi_label, sum(day_trips)::BIGINT AS trips, round(sum(day_revenue), 2) AS revenue,
       revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share
FROM (SELECT unnest(['Yellow Cab', 'Green Cab']) AS taxi_label,
             unnest([yellow_trips, green_trips]) AS day_trips,
             unnest([yellow_revenue, green_revenue]) AS day_revenue
      FROM agg_revenue_daily)
GROUP BY taxi_label
