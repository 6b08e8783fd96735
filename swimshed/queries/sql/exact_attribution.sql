WITH touches AS MATERIALIZED $touches,
reported AS MATERIALIZED (SELECT * FROM $report_figures WHERE layer_name != 'cbsa'),
masks AS (
    SELECT position AS mask, 1 AS depth, 0 AS member, catchment_id
    FROM reported r JOIN catchments c USING (metro_key, club_name) WHERE layer_name = 'club' OR r.pool_name = c.pool_name
)
SELECT r.metro_key, layer_name, club_name, pool_name,
       coalesce(sum(e.population_est), 0)::BIGINT AS population_est,
       coalesce(sum(e.population_white_est), 0)::BIGINT AS population_white_est,
       coalesce(sum(e.population_black_est), 0)::BIGINT AS population_black_est,
       coalesce(sum(e.population_latino_est), 0)::BIGINT AS population_latino_est,
       min(r.population_est) AS reported_est
FROM reported r LEFT JOIN $mask_estimates e ON mask = position
GROUP BY r.metro_key, layer_name, club_name, pool_name
