-- The size and bounds of each area of a table `borders`.
SELECT area, sum(side * ((x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0))) / 2 AS size,
       min(least(x1, x2)) AS xmin, min(least(y1, y2)) AS ymin, max(greatest(x1, x2)) AS xmax, max(greatest(y1, y2)) AS ymax
FROM (SELECT *, min(x1) OVER (PARTITION BY area) AS x0, min(y1) OVER (PARTITION BY area) AS y0 FROM borders)
GROUP BY area
