SELECT *
FROM (VALUES ('yellow', 'Yellow Cab', 'Manhattan & all boroughs'),
             ('green', 'Green Cab', 'Outer boroughs & upper Manhattan'))
     AS fleets(taxi_type, description, coverage_area)
