-- uses: selected_trips
SELECT *,
       if(total_trips >= 1000000, printf('%.1fM', round_even(total_trips / 100000, 0) / 10),
          printf('%.0fK', round_even(total_trips / 1000, 0))) AS trips_label
FROM (SELECT selection, strftime(trip_date, '%Y-%m') AS period, year(trip_date)::INT AS year,
             month(trip_date)::INT AS month, count(*) AS total_trips,
             count(*) FILTER (taxi_type = 'yellow') AS yellow_trips,
             count(*) FILTER (taxi_type = 'green') AS green_trips
      FROM selected_trips
      GROUP BY ALL)
