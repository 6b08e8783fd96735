-- Each listed catchment with each listed tract it touches, and the box of what they share.
WITH left_edges AS MATERIALIZED $catchment_edges, right_edges AS MATERIALIZED $tract_edges
SELECT catchment_id, c.metro_key, club_name, pool_name, written_at, geoid, t.metro_key AS home, xmin, ymin, xmax, ymax
FROM $contacts JOIN $listed_catchments c ON catchment_id = left_id JOIN $listed_outlines t ON geoid = right_id
