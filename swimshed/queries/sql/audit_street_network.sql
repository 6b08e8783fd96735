WITH RECURSIVE
streets AS (
    SELECT segment_id, [from_lon, from_lat] AS start, [to_lon, to_lat] AS finish FROM street_segments
    WHERE from_lon + from_lat + to_lon + to_lat IS NOT NULL AND start != finish
),
steps AS MATERIALIZED (FROM streets UNION ALL SELECT segment_id, finish, start FROM streets),
labels(junction, network_id) USING KEY (junction) AS (
    SELECT start, min(segment_id) FROM steps GROUP BY start
    UNION ALL
    SELECT finish, min(labels.network_id)
    FROM labels JOIN steps ON start = labels.junction JOIN recurring.labels known ON known.junction = finish
    WHERE labels.network_id < known.network_id GROUP BY finish
),
junctions AS (
    SELECT junction[1] AS lon, junction[2] AS lat, network_id,
           count(*) OVER (PARTITION BY network_id) AS network_junctions
    FROM labels
),
places AS (
    SELECT 'pool' AS kind, metro_key, facility_id, NULL::TEXT AS feed_id, NULL::TEXT AS stop_id, lon, lat FROM $origins
    UNION ALL SELECT 'stop', metro_key, NULL, feed_id, stop_id, lon, lat FROM $located_stops
),
links AS (
    SELECT a.lon, a.lat, $distance_a_b AS link_m, network_id, network_junctions
    FROM places a JOIN junctions b ON b.lat BETWEEN a.lat - 0.001 AND a.lat + 0.001 WHERE link_m <= 100
    QUALIFY row_number() OVER (PARTITION BY a.lon, a.lat ORDER BY link_m, b.lon, b.lat) = 1
)
SELECT * EXCLUDE (lon, lat) FROM places LEFT JOIN links USING (lon, lat)
