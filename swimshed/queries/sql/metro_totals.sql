SELECT metro_key, count(geoid) AS tract_count,
       coalesce(sum(population), 0)::BIGINT AS population,
       coalesce(sum(population_white), 0)::BIGINT AS population_white,
       coalesce(sum(population_black), 0)::BIGINT AS population_black,
       coalesce(sum(population_hispanic_latino), 0)::BIGINT AS population_latino
FROM metros LEFT JOIN $listed_tracts USING (metro_key)
GROUP BY metro_key
