WITH all_touches AS MATERIALIZED $touches, pieces AS MATERIALIZED $apportion_pieces,
pools AS MATERIALIZED (
    SELECT metro_key, club_name, pool_name, min(catchment_id) AS pool
    FROM $listed_catchments WHERE club_name IS NOT NULL AND pool_name IS NOT NULL GROUP BY ALL
), affected AS (SELECT DISTINCT pools.*, geoid FROM pools JOIN all_touches USING (metro_key, club_name, pool_name)),
touches AS (FROM all_touches),
masks AS (
    SELECT DISTINCT pool AS mask, 1 AS depth, 0 AS member, catchment_id
    FROM affected a JOIN all_touches b ON a.metro_key = b.metro_key AND a.geoid = b.geoid WHERE NOT $same_pool_a_b
), sums AS (
    SELECT pools.metro_key, pools.club_name, pools.pool_name,
           coalesce(sum(p.population_est), 0)::BIGINT AS metro_est,
           coalesce(sum(CASE WHEN a.pool IS NULL THEN p.population_est ELSE e.population_est END), 0)::BIGINT
               AS remaining_est
    FROM pools LEFT JOIN pieces p USING (metro_key)
    LEFT JOIN affected a ON a.pool = pools.pool AND a.geoid = p.geoid
    LEFT JOIN $mask_estimates e ON e.mask = pools.pool AND e.geoid = p.geoid
    GROUP BY ALL
)
SELECT *, metro_est - remaining_est AS lost_est FROM sums
