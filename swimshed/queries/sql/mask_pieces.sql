-- Tracts cut to masks and measured in UTM, from `touches` and a table `masks` (mask, depth, member,
-- catchment_id). A mask is the land that at least `depth` of its members cover.
WITH zones AS (SELECT metro_key, $utm_zone AS srid FROM touches GROUP BY metro_key),
parts AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY metro_key, mask, depth, geoid) AS area
    FROM masks JOIN touches USING (catchment_id) JOIN zones USING (metro_key)
), areas AS MATERIALIZED (SELECT DISTINCT area, metro_key, mask, depth, geoid, srid FROM parts),
member_edges AS MATERIALIZED (
    SELECT parts.area, 1e9 + depth AS min_weight, member, 1 AS weight, id AS shape_id, x1, y1, x2, y2
    FROM parts JOIN $catchment_edges ON id = catchment_id JOIN $tract_measures box USING (geoid)
    WHERE least(x1, x2) <= box.xmax AND greatest(x1, x2) >= box.xmin
    UNION ALL
    SELECT area, 1e9 + depth, NULL, 1e9, NULL, x1, y1, x2, y2 FROM areas JOIN $tract_edges ON id = geoid
), in_degrees AS MATERIALIZED (SELECT * FROM $covered_border JOIN areas USING (area)),
points AS (SELECT srid, unnest([x1, x2]) AS x, unnest([y1, y2]) AS y FROM in_degrees),
grid AS MATERIALIZED $utm_points,
borders AS (
    SELECT area, side, a.east AS x1, a.north AS y1, b.east AS x2, b.north AS y2
    FROM in_degrees d
    JOIN grid a ON a.srid = d.srid AND a.x = d.x1 AND a.y = d.y1
    JOIN grid b ON b.srid = d.srid AND b.x = d.x2 AND b.y = d.y2
)
SELECT metro_key, mask, depth, geoid, srid, coalesce(size, 0) AS area_m2 FROM areas LEFT JOIN $enclosed_area USING (area)
