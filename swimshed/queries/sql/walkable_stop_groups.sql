WITH links AS MATERIALIZED (
    SELECT [metro_key, from_feed_id, from_stop_id] AS a, [metro_key, to_feed_id, to_stop_id] AS b FROM $stop_footpaths
    UNION ALL SELECT [metro_key, feed_id, stop_id], [metro_key, feed_id, stop_id] FROM $located_stops
)
SELECT node[1] AS metro_key, node[2] AS feed_id, node[3] AS stop_id,
       component[2] AS group_feed_id, component[3] AS group_stop_id,
       count(*) OVER linked AS group_size, count(DISTINCT node[2]) OVER linked AS feed_count
FROM $least_connected WINDOW linked AS (PARTITION BY component)
