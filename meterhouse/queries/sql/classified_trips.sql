-- Every trip with the first rule that it breaks, or 0: in batch cleaning and in a stream.
-- uses: screened_trips
SELECT *,
       coalesce(trunc(median(if(early_rule_no IS NULL, passengers, NULL))
                      OVER (PARTITION BY taxi_type)), 1) AS passenger_fill,
       CASE WHEN early_rule_no IS NOT NULL THEN early_rule_no
            WHEN coalesce(passengers, passenger_fill) NOT BETWEEN 1 AND 6 THEN 9
            WHEN duration_minutes NOT BETWEEN 1 AND 480 THEN 10
            ELSE 0
       END AS rule_no,
       CASE WHEN early_rule_no IS NOT NULL THEN early_rule_no
            WHEN coalesce(passengers, 1) NOT BETWEEN 1 AND 6 THEN 9
            WHEN duration_minutes NOT BETWEEN 1 AND 480 THEN 10
            ELSE 0
       END AS stream_rule_no
FROM screened_trips
