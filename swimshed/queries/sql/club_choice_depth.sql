WITH touches AS MATERIALIZED $touches,
masks AS (
    SELECT 0 AS mask, unnest([1, 2, 3, 4, 5]) AS depth, club_name AS member, catchment_id
    FROM catchments WHERE club_name IS NOT NULL
)
SELECT metro_key, depth AS min_clubs, count(geoid) AS tract_count, coalesce(sum(area_m2), 0) AS area_m2,
       coalesce(sum(population_est), 0)::BIGINT AS population_est
FROM (SELECT DISTINCT metro_key, unnest([1, 2, 3, 4, 5]) AS depth FROM $listed_catchments)
LEFT JOIN (SELECT * FROM $mask_estimates WHERE area_m2 != 0) USING (metro_key, depth)
GROUP BY metro_key, depth
