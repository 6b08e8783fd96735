-- Counts, area, length, bounds and centre of each shape in a table `edges` of ring edges.
WITH crossed AS (SELECT *, (x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0) AS turn FROM edges),
per_ring AS (
    SELECT id, polygon_no, ring_no, count(*) + 1 AS positions, sum(sqrt((x2 - x1) ** 2 + (y2 - y1) ** 2)) AS border,
           abs(sum(turn)) / CASE WHEN ring_no = 1 THEN 2 ELSE -2 END AS mass,
           min(x0) + sum(turn * ((x1 - x0) + (x2 - x0))) / (3 * sum(turn)) AS cx,
           min(y0) + sum(turn * ((y1 - y0) + (y2 - y0))) / (3 * sum(turn)) AS cy,
           min(x1) AS west, min(y1) AS south, max(x1) AS east, max(y1) AS north
    FROM crossed GROUP BY id, polygon_no, ring_no
)
SELECT id, count_if(ring_no = 1)::INT AS polygon_count, count_if(ring_no > 1)::INT AS hole_count,
       sum(positions)::INT AS vertex_count, sum(mass) AS area, sum(border) AS perimeter,
       min(west) AS xmin, min(south) AS ymin, max(east) AS xmax, max(north) AS ymax,
       sum(mass * cx) / sum(mass) AS centre_x, sum(mass * cy) / sum(mass) AS centre_y
FROM per_ring GROUP BY id
