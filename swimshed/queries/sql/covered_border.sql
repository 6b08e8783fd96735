-- The border of the land that members weighing at least min_weight cover, for each area of a table
-- `member_edges` (area, min_weight, member, weight, shape_id, x1, y1, x2, y2). Edges are cut at all
-- crossings, and a point just beside each stretch is tested. `side` is 1 if the inside is on the left.
WITH lines AS MATERIALIZED (
    SELECT row_number() OVER () AS line, area, min_weight, p[1] AS x, p[2] AS y, q[1] - p[1] AS dx, q[2] - p[2] AS dy
    FROM (SELECT DISTINCT area, min_weight, least([x1, y1], [x2, y2]) AS p, greatest([x1, y1], [x2, y2]) AS q
          FROM member_edges)
    WHERE p != q
), cuts AS (
    SELECT line, unnest([0e0, 1e0]) AS t FROM lines
    UNION
    SELECT a.line, ((b.x - a.x) * b.dy - (b.y - a.y) * b.dx) / (a.dx * b.dy - a.dy * b.dx) AS t
    FROM lines a JOIN lines b ON a.area = b.area AND a.x <= b.x + b.dx AND b.x <= a.x + a.dx
    WHERE t > 0 AND t < 1 AND ((b.x - a.x) * a.dy - (b.y - a.y) * a.dx) / (a.dx * b.dy - a.dy * b.dx) BETWEEN 0 AND 1
), stretches AS MATERIALIZED (
    SELECT line, t AS t0, lead(t) OVER along AS t1, row_number() OVER along AS place
    FROM cuts WINDOW along AS (PARTITION BY line ORDER BY t) QUALIFY t1 IS NOT NULL
), probes AS MATERIALIZED (
    SELECT line, place, area, min_weight, side,
           x + dx * (t0 + t1) / 2 - side * 1e-12 * dy / sqrt(dx * dx + dy * dy) AS px,
           y + dy * (t0 + t1) / 2 + side * 1e-12 * dx / sqrt(dx * dx + dy * dy) AS py
    FROM (SELECT *, unnest([1, -1]) AS side FROM stretches) JOIN lines USING (line)
), covers AS (
    SELECT DISTINCT line, place, side, p.min_weight, member, weight
    FROM probes p JOIN member_edges e ON p.area = e.area AND least(x1, x2) <= px AND px < greatest(x1, x2)
    WHERE (y1 - py) + (px - x1) * (y2 - y1) / (x2 - x1) > 0
    GROUP BY line, place, side, p.min_weight, member, weight, shape_id HAVING count(*) % 2 = 1
), border AS (
    SELECT line, place, min(side) AS side
    FROM (SELECT line, place, side FROM covers GROUP BY line, place, side HAVING sum(weight) >= min(min_weight))
    GROUP BY line, place HAVING count(*) = 1
), runs AS (
    SELECT line, side, min(t0) AS t0, max(t1) AS t1
    FROM (SELECT *, place - row_number() OVER (PARTITION BY line, side ORDER BY place) AS run
          FROM border JOIN stretches USING (line, place))
    GROUP BY line, side, run
)
SELECT area, side, x + dx * t0 AS x1, y + dy * t0 AS y1, x + dx * t1 AS x2, y + dy * t1 AS y2
FROM runs JOIN lines USING (line)
