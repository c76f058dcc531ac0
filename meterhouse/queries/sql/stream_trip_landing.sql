-- uses: raw_trips
SELECT * FROM raw_trips
