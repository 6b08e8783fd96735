SELECT metro_key, statefp, countyfp, county_name, central_outlying_county,
       count(*) AS tract_count, count_if(reached)::BIGINT AS tracts_reached,
       coalesce(sum(population), 0)::BIGINT AS population, sum(covered)::BIGINT AS population_est,
       100 * sum(covered) / nullif(sum(population), 0) AS population_pct
FROM $covered_tracts JOIN county_metro USING (statefp, countyfp)
GROUP BY metro_key, statefp, countyfp, county_name, central_outlying_county
