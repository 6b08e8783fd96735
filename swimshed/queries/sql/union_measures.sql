-- Area and bounds of each metro's union (null club_name) and each club's.
WITH members AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY metro_key, club_name) AS area
    FROM (SELECT metro_key, club_name, catchment_id FROM $listed_catchments WHERE club_name IS NOT NULL
          UNION ALL SELECT metro_key, NULL, catchment_id FROM $listed_catchments)
), member_edges AS MATERIALIZED (
    SELECT area, 1 AS min_weight, 0 AS member, 1 AS weight, id AS shape_id, x1, y1, x2, y2
    FROM members JOIN $catchment_edges ON id = catchment_id
), borders AS $covered_border
SELECT metro_key, club_name, feature_count, coalesce(size, 0) AS area_deg2, xmin, ymin, xmax, ymax
FROM (SELECT area, metro_key, club_name, count(*) AS feature_count FROM members GROUP BY ALL)
LEFT JOIN $enclosed_area USING (area)
