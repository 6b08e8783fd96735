WITH tracts AS (SELECT * FROM $listed_tracts JOIN $tract_measures USING (geoid)),
by_column AS (
    SELECT *, unnest(generate_series(floor((xmin + 180) / 360 * 1024)::INT, floor((xmax + 180) / 360 * 1024)::INT)) AS x
    FROM tracts
), by_tile AS (
    SELECT *, unnest(generate_series(floor((1 - asinh(tan(radians(ymax))) / pi()) * 512)::INT,
                                     floor((1 - asinh(tan(radians(ymin))) / pi()) * 512)::INT)) AS y
    FROM by_column
), cells AS MATERIALIZED (
    SELECT row_number() OVER () AS cell, geoid, x, y, coalesce(population, 0) / area AS density,
           360 * x / 1024 - 180 AS w, degrees(atan(sinh(pi() * (1 - (y + 1) / 512)))) AS s,
           360 * (x + 1) / 1024 - 180 AS e, degrees(atan(sinh(pi() * (1 - y / 512)))) AS n
    FROM by_tile
), member_edges AS MATERIALIZED (
    SELECT cell AS area, 2 AS min_weight, 0 AS member, 1 AS weight, 0 AS shape_id, x1, y1, x2, y2
    FROM cells JOIN $tract_edges ON id = geoid
    UNION ALL
    SELECT cell, 2, 1, 1, 1, unnest([w, e, e, w]), unnest([s, s, n, n]), unnest([e, e, w, w]), unnest([s, n, n, s])
    FROM cells
), borders AS $covered_border
SELECT z, (x >> (10 - z))::INT AS x, (y >> (10 - z))::INT AS y,
       count(DISTINCT geoid) AS tract_count, sum(density * size) AS population
FROM (SELECT *, unnest(range(11))::INT AS z FROM cells JOIN $enclosed_area ON area = cell)
GROUP BY 1, 2, 3
