WITH candidates AS MATERIALIZED (
    SELECT catchment_id, geoid, lon, lat
    FROM $tract_centres JOIN $catchment_measures ON lon BETWEEN xmin AND xmax AND lat BETWEEN ymin AND ymax
), hits AS (
    SELECT catchment_id, geoid FROM candidates JOIN $catchment_edges ON id = catchment_id
    GROUP BY catchment_id, geoid HAVING $edges_cover_point
), tracts AS $listed_tracts,
served AS (
    SELECT DISTINCT c.metro_key, club_name, pool_name, geoid, population
    FROM hits JOIN $listed_catchments c USING (catchment_id) JOIN tracts USING (geoid)
    WHERE club_name IS NOT NULL AND pool_name IS NOT NULL
), shares AS (
    SELECT geoid, coalesce(1e5 / nullif(sum(population) OVER (PARTITION BY metro_key, club_name, pool_name), 0), 0) AS share
    FROM served
)
SELECT geoid, metro_key, count(share) AS pool_count, coalesce(sum(share), 0) AS score
FROM tracts LEFT JOIN shares USING (geoid) GROUP BY geoid, metro_key
