WITH budgets AS (SELECT metro_key, population AS everyone, unnest([15, 30, 45, 60]) AS budget_min FROM $metro_totals),
reached AS (
    SELECT DISTINCT metro_key, budget_min, geoid FROM budgets JOIN $pool_tract_travel_times USING (metro_key)
    WHERE travel_sec <= 60 * budget_min
)
SELECT metro_key, budget_min, count(geoid) AS tracts_reached, coalesce(sum(population), 0)::BIGINT AS population,
       coalesce(sum(population_white), 0)::BIGINT AS population_white,
       coalesce(sum(population_black), 0)::BIGINT AS population_black,
       coalesce(sum(population_hispanic_latino), 0)::BIGINT AS population_latino,
       100 * coalesce(sum(population), 0) / nullif(min(everyone), 0) AS population_pct
FROM budgets LEFT JOIN (FROM reached JOIN $listed_tracts USING (metro_key, geoid)) USING (metro_key, budget_min)
GROUP BY metro_key, budget_min
