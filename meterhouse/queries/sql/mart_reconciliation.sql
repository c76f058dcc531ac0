-- uses: exact_trips, agg_revenue_daily, agg_revenue_by_zone, agg_heatmap_hour_day
-- uses: agg_weather_vs_trips, agg_holiday_comparison
SELECT mart, coalesce(trips, 0)::BIGINT AS mart_trips,
       (SELECT count(*) FROM exact_trips) AS fact_trips,
       (SELECT count(*) FROM exact_trips) - mart_trips AS missing_trips,
       coalesce(round(amount, 2), 0) AS mart_revenue,
       (SELECT (coalesce(sum(revenue), 0) + 5000) // 10000 / 100 FROM exact_trips) AS fact_revenue,
       round((SELECT (coalesce(sum(revenue), 0) + 5000) // 10000 / 100 FROM exact_trips)
             - mart_revenue, 2) AS missing_revenue
FROM (SELECT 'agg_revenue_daily' AS mart, sum(total_trips) AS trips, sum(total_revenue) AS amount
      FROM agg_revenue_daily
      UNION ALL SELECT 'agg_revenue_by_zone', sum(total_trips), sum(total_revenue)
      FROM agg_revenue_by_zone
      UNION ALL SELECT 'agg_heatmap_hour_day', sum(total_trips), sum(total_revenue)
      FROM agg_heatmap_hour_day
      UNION ALL SELECT 'agg_weather_vs_trips', sum(total_trips), sum(total_revenue)
      FROM agg_weather_vs_trips
      UNION ALL SELECT 'agg_holiday_comparison', sum(total_trips), sum(total_revenue)
      FROM agg_holiday_comparison)
