-- The report without shapes, with each row's position.
WITH pieces AS MATERIALIZED $apportion_pieces, touched AS MATERIALIZED $touches,
features AS (SELECT * FROM $listed_catchments LEFT JOIN (SELECT catchment_id, geoid FROM touched) USING (catchment_id)),
credits AS (
    SELECT DISTINCT metro_key, 'cbsa' AS layer_name, NULL AS club_name, NULL AS pool_name, geoid FROM features
    UNION ALL SELECT DISTINCT metro_key, 'club', club_name, NULL, geoid FROM features WHERE club_name IS NOT NULL
    UNION ALL SELECT metro_key, 'pool', club_name, pool_name, geoid FROM features
              WHERE club_name IS NOT NULL AND pool_name IS NOT NULL
), sums AS (
    SELECT metro_key, layer_name, club_name, pool_name, coalesce(sum(COLUMNS('^population.*')), 0)::BIGINT AS '\0'
    FROM credits LEFT JOIN pieces USING (metro_key, geoid) GROUP BY metro_key, layer_name, club_name, pool_name
)
SELECT row_number() OVER (ORDER BY metro_ord, layer_name, club_name, pool_name) AS position,
       metro_key, cbsa_name, layer_name, pool_name, club_name, cbsa_mhi,
       population_est,
       round_even(100 * (population_est / nullif(population, 0)) * 100, 0) / 100 AS population_pct,
       population_white_est,
       round_even(100 * (population_white_est / nullif(population_white, 0)) * 100, 0) / 100 AS population_white_pct,
       population_black_est,
       round_even(100 * (population_black_est / nullif(population_black, 0)) * 100, 0) / 100 AS population_black_pct,
       population_latino_est,
       round_even(100 * (population_latino_est / nullif(population_latino, 0)) * 100, 0) / 100 AS population_latino_pct,
       round_even(100 * population_mhi_weight / nullif(population_est, 0) * 100, 0) / 100 AS pct_over_cbsa_mhi
FROM sums JOIN $metro_totals USING (metro_key) JOIN $metro_dimension USING (metro_key)
