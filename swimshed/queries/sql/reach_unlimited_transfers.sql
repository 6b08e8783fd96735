WITH RECURSIVE calls AS (SELECT *, 0 AS timetable FROM $day_timetable),
hops AS MATERIALIZED (FROM $ride_options WHERE departure_sec >= 64800 AND end_sec <= 68400),
walks AS MATERIALIZED (
    SELECT * EXCLUDE (distance_m) FROM $stop_footpaths
    UNION ALL SELECT metro_key, feed_id, stop_id, feed_id, stop_id, 0 FROM $located_stops
), best(metro_key, facility_id, feed_id, stop_id, arrival_sec, rides)
USING KEY (metro_key, facility_id, feed_id, stop_id) AS (
    SELECT metro_key, facility_id, feed_id, stop_id, arrival_sec, 0 FROM $walk_access
    UNION ALL
    SELECT later.* FROM (
        SELECT b.metro_key, facility_id, to_feed_id AS feed_id, to_stop_id AS stop_id,
               min(end_sec + walk_sec) AS at_sec, min(rides) + 1
        FROM best b JOIN hops USING (metro_key, feed_id, stop_id)
        JOIN walks w ON w.metro_key = b.metro_key AND from_feed_id = b.feed_id AND from_stop_id = end_stop_id
        WHERE departure_sec >= arrival_sec GROUP BY 1, 2, 3, 4
    ) later LEFT JOIN recurring.best known USING (metro_key, facility_id, feed_id, stop_id)
    WHERE at_sec < coalesce(known.arrival_sec, 68401)
)
FROM best
