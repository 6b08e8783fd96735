SELECT *, 100 * population_est / nullif(sum(population_est) OVER (PARTITION BY metro_key), 0) AS pct_of_covered
FROM (SELECT metro_key, home AS home_metro_key, count(*) AS piece_count,
             coalesce(sum(population_est), 0)::BIGINT AS population_est
      FROM $piece_estimates GROUP BY metro_key, home)
