WITH clubs AS MATERIALIZED (SELECT * FROM $union_measures WHERE club_name IS NOT NULL),
pairs AS MATERIALIZED (
    SELECT row_number() OVER () AS area, a.metro_key, a.club_name AS club_a, b.club_name AS club_b,
           a.area_deg2 AS area_a, b.area_deg2 AS area_b
    FROM clubs a JOIN clubs b ON a.metro_key = b.metro_key AND a.club_name < b.club_name
    WHERE a.xmin < b.xmax AND b.xmin < a.xmax AND a.ymin < b.ymax AND b.ymin < a.ymax
), member_edges AS MATERIALIZED (
    SELECT area, 2 AS min_weight, club_name AS member, 1 AS weight, id AS shape_id, x1, y1, x2, y2
    FROM (SELECT area, metro_key, unnest([club_a, club_b]) AS club_name FROM pairs)
    JOIN catchments USING (metro_key, club_name) JOIN $catchment_edges ON id = catchment_id
), borders AS $covered_border
SELECT metro_key, club_a, club_b, size AS shared_deg2, size / area_a AS share_of_a, size / area_b AS share_of_b,
       size / (area_a + area_b - size) AS jaccard
FROM pairs JOIN $enclosed_area USING (area)
