-- uses: exact_trips
SELECT taxi_type, payment_type, count(*) AS total_trips,
       count(*) FILTER (tip_amount > 0) AS tipped_trips, sum(tip) / 1e6 AS total_tip,
       sum(tip) / sum(fare) AS tip_rate, median(tip_amount) FILTER (tip_amount > 0) AS median_tip
FROM exact_trips
GROUP BY ALL
