-- Every cleaned trip twice: under the selection 'all', and under its own taxi type.
-- uses: exact_trips
SELECT *, unnest(['all', taxi_type]) AS selection FROM exact_trips
