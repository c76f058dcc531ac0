-- uses: clean_trips
SELECT pulocationid AS location_id, row_number() OVER ranking::INT AS peak_rank,
       day_of_week, pickup_hour, count(*) AS total_trips,
       total_trips / sum(total_trips) OVER (PARTITION BY pulocationid) AS share_of_zone
FROM clean_trips
GROUP BY pulocationid, day_of_week, pickup_hour
WINDOW ranking AS (PARTITION BY pulocationid ORDER BY count(*) DESC, day_of_week, pickup_hour)
QUALIFY peak_rank <= 3
