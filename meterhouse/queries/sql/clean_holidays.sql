SELECT holiday_date, holiday_name, holiday_year FROM holidays
