-- uses: clean_trips
SELECT * EXCLUDE (trip_date, pickup_hour, day_of_week, duration_minutes),
       total_amount * (copies - 1) AS surplus_revenue
FROM (SELECT *, count(*) AS copies FROM clean_trips GROUP BY ALL)
WHERE copies > 1
