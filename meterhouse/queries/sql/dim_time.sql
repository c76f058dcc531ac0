-- uses: clean_trips
SELECT date, year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day,
       day_of_week, dayname(date) AS day_name, day_of_week IN (0, 6) AS is_weekend,
       date IN (SELECT holiday_date::DATE FROM holidays) AS is_holiday, NULL::INT AS hour
FROM (SELECT DISTINCT trip_date AS date, day_of_week FROM clean_trips)
