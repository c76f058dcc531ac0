-- uses: holiday_answers
SELECT unnest(arg_min(listed, response_id), recursive := true), request_year AS holiday_year
FROM holiday_answers
GROUP BY request_year
