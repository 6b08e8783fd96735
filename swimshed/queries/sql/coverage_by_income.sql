WITH ranked AS (
    SELECT *, CASE WHEN median_household_income >= 0
                   THEN 5 * (rank() OVER (peers ORDER BY median_household_income) - 1) // count(*) OVER peers + 1
                   ELSE 0 END::INT AS income_fifth
    FROM $covered_tracts WINDOW peers AS (PARTITION BY metro_key, median_household_income >= 0)
)
SELECT metro_key, income_fifth, count(*) AS tract_count, coalesce(sum(population), 0)::BIGINT AS population,
       sum(covered)::BIGINT AS population_est, 100 * sum(covered) / nullif(sum(population), 0) AS population_pct
FROM ranked GROUP BY metro_key, income_fifth
