WITH touches AS MATERIALIZED $touches,
masks AS (SELECT 0 AS mask, 1 AS depth, 0 AS member, catchment_id FROM catchments)
SELECT metro_key, geoid, srid, area_m2 FROM $mask_pieces
