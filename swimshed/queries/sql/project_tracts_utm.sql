WITH measured AS (SELECT * FROM $listed_outlines JOIN $tract_measures USING (geoid)),
zones AS (SELECT metro_key, $utm_zone AS srid FROM measured GROUP BY metro_key),
zoned AS (SELECT geoid AS id, metro_key, srid FROM measured JOIN zones USING (metro_key)),
sides AS (SELECT * FROM $tract_edges JOIN zoned USING (id)),
points AS (SELECT srid, x1 AS x, y1 AS y FROM sides),
grid AS $utm_points,
edges AS (
    SELECT id, polygon_no, ring_no, o.east AS x0, o.north AS y0, a.east AS x1, a.north AS y1, b.east AS x2, b.north AS y2
    FROM sides s
    JOIN grid o ON o.srid = s.srid AND o.x = s.x0 AND o.y = s.y0
    JOIN grid a ON a.srid = s.srid AND a.x = s.x1 AND a.y = s.y1
    JOIN grid b ON b.srid = s.srid AND b.x = s.x2 AND b.y = s.y2
)
SELECT id AS geoid, metro_key, srid, xmin, ymin, xmax, ymax, area AS area_m2, perimeter AS perimeter_m
FROM $shape_measures JOIN zoned USING (id)
