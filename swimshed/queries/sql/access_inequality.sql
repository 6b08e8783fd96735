WITH scored AS MATERIALIZED (SELECT * FROM $floating_catchment_score JOIN $listed_tracts USING (geoid, metro_key)),
gaps AS (
    SELECT metro_key, sum(a.population * b.population * abs(a.score - b.score)) AS gap
    FROM scored a JOIN scored b USING (metro_key) GROUP BY metro_key
)
SELECT metro_key,
       sum(score * population) / nullif(sum(population), 0) AS mean_score,
       sum(score * population_white) / nullif(sum(population_white), 0) AS mean_score_white,
       sum(score * population_black) / nullif(sum(population_black), 0) AS mean_score_black,
       sum(score * population_hispanic_latino) / nullif(sum(population_hispanic_latino), 0) AS mean_score_latino,
       min(gap) / (2 * nullif(mean_score, 0) * sum(population) ** 2) AS gini
FROM scored JOIN gaps USING (metro_key) GROUP BY metro_key
