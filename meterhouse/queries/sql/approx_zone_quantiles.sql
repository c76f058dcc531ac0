-- uses: clean_trips
SELECT taxi_type, location_id, trips,
       fares[(50 * trips + 99) // 100] AS fare_p50, fares[(90 * trips + 99) // 100] AS fare_p90,
       fares[(99 * trips + 99) // 100] AS fare_p99,
       durations[(50 * trips + 99) // 100] AS duration_p50,
       durations[(90 * trips + 99) // 100] AS duration_p90,
       durations[(99 * trips + 99) // 100] AS duration_p99
FROM (SELECT taxi_type, pulocationid AS location_id, count(*) AS trips,
             list_sort(list(fare_amount)) AS fares, list_sort(list(duration_minutes)) AS durations
      FROM clean_trips
      GROUP BY ALL)
