-- uses: agg_revenue_daily
SELECT selection, coalesce(trips, 0)::BIGINT AS total_trips,
       coalesce(round(revenue, 2), 0) AS total_revenue, round(tips, 2) AS total_tips,
       if(total_trips = 0, 0, total_revenue / total_trips) AS avg_revenue_per_trip
FROM (SELECT unnest(['all', 'yellow', 'green']) AS selection,
             unnest([sum(total_trips), sum(yellow_trips), sum(green_trips)]) AS trips,
             unnest([sum(yellow_revenue) + sum(green_revenue), sum(yellow_revenue),
                     sum(green_revenue)]) AS revenue,
             sum(total_tip) AS tips
      FROM agg_revenue_daily)
