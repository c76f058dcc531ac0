-- uses: stream_clean_trips
SELECT trip_date, trip_date IN (SELECT holiday_date::DATE FROM holidays) AS is_holiday,
       count(*) AS total_trips, round(sum(revenue), 2)::DOUBLE AS total_revenue,
       round(sum(tip_amount::DECIMAL(38, 6)), 2)::DOUBLE AS total_tip,
       count(*) FILTER (taxi_type = 'yellow') AS yellow_trips,
       round(sum(revenue) FILTER (taxi_type = 'yellow'), 2)::DOUBLE AS yellow_revenue,
       count(*) FILTER (taxi_type = 'green') AS green_trips,
       round(sum(revenue) FILTER (taxi_type = 'green'), 2)::DOUBLE AS green_revenue
FROM (SELECT *, total_amount::DECIMAL(38, 6) AS revenue FROM stream_clean_trips)
GROUP BY trip_date
