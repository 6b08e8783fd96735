-- The edges of a table `shapes` (id, shape), with the ring they belong to.
WITH polygons AS (SELECT id, unnest(shape) AS rings, generate_subscripts(shape, 1) AS polygon_no FROM shapes),
rings AS (SELECT id, polygon_no, unnest(rings) AS ring, generate_subscripts(rings, 1) AS ring_no FROM polygons),
ends AS (SELECT id, polygon_no, ring_no, ring[1] AS o, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings)
SELECT id, polygon_no, ring_no, o[1] AS x0, o[2] AS y0, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2 FROM ends
