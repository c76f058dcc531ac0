-- The shoelace formula, on coordinates scaled to whole billionths of a degree so that it is exact.
WITH rings AS (
    SELECT shape_id,
           [{x: (p.lon * 1e9)::HUGEINT, y: (p.lat * 1e9)::HUGEINT}
            FOR p IN ring IF isfinite(p.lon) AND isfinite(p.lat)] AS points
    FROM (SELECT shape_id, unnest(rings) AS ring FROM zone_shapes)
), edges AS (
    SELECT *, a.x * b.y - b.x * a.y AS area
    FROM (SELECT shape_id, unnest(points) AS a, unnest(points[2:] || points[:1]) AS b FROM rings)
)
SELECT shape_id, locationid AS location_id,
       sum(area * (a.y + b.y)) / nullif(3 * sum(area), 0) / 1e9 AS lat,
       sum(area * (a.x + b.x)) / nullif(3 * sum(area), 0) / 1e9 AS lon
FROM zone_shapes LEFT JOIN edges USING (shape_id)
GROUP BY shape_id, locationid
