-- uses: selected_trips, dim_time
SELECT selection, is_holiday,
       if(is_holiday, 'Hari Libur Nasional', 'Hari Kerja Biasa') AS day_label,
       count(*) AS total_trips
FROM selected_trips JOIN dim_time ON date = trip_date
GROUP BY ALL
