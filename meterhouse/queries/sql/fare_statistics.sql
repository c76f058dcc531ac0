-- uses: clean_trips
SELECT count(*) AS trips, avg(total_amount) AS mean_fare, stddev_samp(total_amount) AS std_fare,
       min(total_amount) AS min_fare, max(total_amount) AS max_fare
FROM clean_trips
