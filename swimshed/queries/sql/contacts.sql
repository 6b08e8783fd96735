-- Where shapes of `left_edges` and `right_edges` meet: edge crossings, and vertices of one inside the other.
WITH left_boxes AS (WITH edges AS (FROM left_edges) FROM $shape_measures),
right_boxes AS (WITH edges AS (FROM right_edges) FROM $shape_measures),
candidates AS MATERIALIZED (
    SELECT l.id AS left_id, r.id AS right_id FROM left_boxes l JOIN right_boxes r
    ON l.xmin <= r.xmax AND r.xmin <= l.xmax AND l.ymin <= r.ymax AND r.ymin <= l.ymax
), edge_pairs AS NOT MATERIALIZED (
    SELECT left_id, right_id, l, r FROM candidates JOIN left_edges l ON l.id = left_id JOIN right_edges r ON r.id = right_id
), shares AS (
    SELECT *, nullif((l.x2 - l.x1) * (r.y2 - r.y1) - (l.y2 - l.y1) * (r.x2 - r.x1), 0) AS turn,
           ((r.x1 - l.x1) * (r.y2 - r.y1) - (r.y1 - l.y1) * (r.x2 - r.x1)) / turn AS t,
           ((r.x1 - l.x1) * (l.y2 - l.y1) - (r.y1 - l.y1) * (l.x2 - l.x1)) / turn AS u
    FROM edge_pairs
), vertices AS (
    SELECT left_id, right_id, 1 AS side, l.polygon_no, l.ring_no, l.x1 AS lon, l.y1 AS lat, r.x1, r.y1, r.x2, r.y2
    FROM edge_pairs
    UNION ALL
    SELECT left_id, right_id, 2, r.polygon_no, r.ring_no, r.x1, r.y1, l.x1, l.y1, l.x2, l.y2 FROM edge_pairs
), shared AS (
    SELECT left_id, right_id, l.x1 + t * (l.x2 - l.x1) AS lon, l.y1 + t * (l.y2 - l.y1) AS lat
    FROM shares WHERE t BETWEEN 0 AND 1 AND u BETWEEN 0 AND 1
    UNION ALL
    SELECT left_id, right_id, lon, lat FROM vertices WHERE lon BETWEEN least(x1, x2) AND greatest(x1, x2)
    GROUP BY left_id, right_id, side, polygon_no, ring_no, lon, lat HAVING $edges_cover_point
)
SELECT left_id, right_id, min(lon) AS xmin, min(lat) AS ymin, max(lon) AS xmax, max(lat) AS ymax
FROM shared GROUP BY left_id, right_id
