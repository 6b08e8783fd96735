-- A metro's outline is made of the edges that only one of its tracts has.
WITH tracts AS (SELECT * FROM $listed_outlines JOIN $tract_measures USING (geoid)),
single AS (
    SELECT metro_key, min(sqrt((x2 - x1) ** 2 + (y2 - y1) ** 2)) AS length
    FROM $tract_edges JOIN tracts ON geoid = id
    GROUP BY metro_key, least([x1, y1], [x2, y2]), greatest([x1, y1], [x2, y2]) HAVING count(*) = 1
)
SELECT metro_key, count(*) AS tract_count, sum(area) AS area_deg2,
       (SELECT sum(length) FROM single WHERE single.metro_key = tracts.metro_key) AS boundary_deg,
       min(xmin) AS xmin, min(ymin) AS ymin, max(xmax) AS xmax, max(ymax) AS ymax
FROM tracts GROUP BY metro_key
