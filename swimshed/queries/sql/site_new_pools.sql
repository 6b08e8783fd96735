WITH RECURSIVE needs AS MATERIALIZED (
    SELECT metro_key, geoid, lon, lat, coalesce(population, 0) - covered AS need
    FROM $covered_tracts JOIN $tract_centres USING (metro_key, geoid)
), serves AS MATERIALIZED (
    SELECT metro_key, a.geoid AS site, b.geoid AS tract, b.need
    FROM needs a JOIN needs b USING (metro_key) WHERE $distance_a_b <= 5040
), picks(metro_key, pick, geoid, gain, total_gain, served) AS (
    SELECT metro_key, 0, NULL::VARCHAR, 0::BIGINT, 0::BIGINT, []::VARCHAR[] FROM metros
    UNION ALL
    SELECT metro_key, pick + 1, site, sum(need), total_gain + sum(need), any_value(served) || list(tract)
    FROM picks JOIN serves USING (metro_key) WHERE pick < 5 AND NOT list_contains(served, tract)
    GROUP BY metro_key, pick, site, total_gain HAVING sum(need) > 0
    QUALIFY row_number() OVER (PARTITION BY metro_key ORDER BY sum(need) DESC, site) = 1
)
SELECT * EXCLUDE (served) FROM picks WHERE pick > 0
