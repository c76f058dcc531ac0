-- uses: dim_time, holiday_answers
SELECT date, is_holiday AS was_holiday,
       coalesce(list_contains([holiday.holiday_date::DATE FOR holiday IN latest], date), is_holiday)
           AS is_holiday
FROM dim_time
LEFT JOIN (SELECT request_year AS year, arg_max(listed, response_id) AS latest
           FROM holiday_answers
           GROUP BY request_year) USING (year)
