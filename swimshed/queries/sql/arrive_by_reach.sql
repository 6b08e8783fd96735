WITH calls AS (SELECT *, 0 AS timetable FROM $day_timetable),
hops AS MATERIALIZED (FROM $ride_options WHERE end_sec <= 64800),
walked AS MATERIALIZED (
    SELECT metro_key, facility_id, feed_id, stop_id AS end_stop_id, 64800 - walk_sec AS by_sec FROM $walk_access
), rode AS MATERIALIZED (
    SELECT metro_key, facility_id, feed_id, stop_id AS end_stop_id, max(departure_sec) AS by_sec
    FROM walked JOIN hops USING (metro_key, feed_id, end_stop_id) WHERE end_sec <= walked.by_sec GROUP BY 1, 2, 3, 4
), changed AS MATERIALIZED (
    FROM rode
    UNION ALL
    SELECT rode.metro_key, facility_id, from_feed_id, from_stop_id, by_sec - walk_sec
    FROM rode JOIN $stop_footpaths f ON f.metro_key = rode.metro_key AND to_feed_id = feed_id AND to_stop_id = end_stop_id
), starts AS (
    SELECT *, 0 AS legs FROM walked
    UNION ALL SELECT *, 1 FROM changed
    UNION ALL SELECT metro_key, facility_id, feed_id, stop_id, departure_sec, 2
              FROM changed JOIN hops USING (metro_key, feed_id, end_stop_id) WHERE end_sec <= by_sec
)
SELECT metro_key, facility_id, feed_id, end_stop_id AS stop_id, max(by_sec) AS leave_sec,
       arg_max(legs, by_sec * 3 - legs) AS rides
FROM starts WHERE by_sec >= 61200 GROUP BY ALL
