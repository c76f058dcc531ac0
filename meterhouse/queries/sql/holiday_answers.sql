-- The usable answers of the holiday feed, each with its validly dated holidays.
SELECT response_id, request_year,
       [{holiday_date: try_cast(entry ->> 'date' AS DATE)::TIMESTAMP,
         holiday_name: entry ->> 'name'}
        FOR entry IN json_extract(document, '$[*]')
        IF regexp_full_match(entry ->> 'date', '\d{4}-\d{2}-\d{2}')
           AND try_cast(entry ->> 'date' AS DATE) IS NOT NULL] AS listed
FROM (SELECT *, if(json_valid(body), body, NULL)::JSON AS document FROM holiday_responses)
WHERE http_status = 200 AND json_type(document) = 'ARRAY'
  AND len([kind FOR kind IN json_type(document, '$[*]') IF kind != 'OBJECT']) = 0
