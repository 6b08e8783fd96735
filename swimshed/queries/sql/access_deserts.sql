WITH unreached AS MATERIALIZED (SELECT * FROM $listed_tracts ANTI JOIN $touches USING (geoid)),
segments AS MATERIALIZED (
    SELECT metro_key, geoid, least([x1, y1], [x2, y2]) AS p, greatest([x1, y1], [x2, y2]) AS q
    FROM unreached JOIN $tract_edges ON id = geoid WHERE x1 != x2 OR y1 != y2
), links AS MATERIALIZED (
    SELECT DISTINCT l.geoid AS a, r.geoid AS b FROM segments l JOIN segments r USING (metro_key, p, q)
)
SELECT component AS desert_id, metro_key, count(*) AS tract_count,
       coalesce(sum(population), 0)::BIGINT AS population, sum(aland)::BIGINT AS aland
FROM unreached JOIN $least_connected ON node = geoid GROUP BY component, metro_key
