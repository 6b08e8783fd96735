-- The earliest arrivals with one transfer, for each row of a table `scenarios` (timetable, depart_sec).
WITH rides AS MATERIALIZED $ride_options,
walked AS MATERIALIZED (
    SELECT timetable, depart_sec, metro_key, facility_id, feed_id, stop_id, depart_sec + walk_sec AS at_sec
    FROM scenarios JOIN $walk_access USING (metro_key)
), rode AS MATERIALIZED (
    SELECT timetable, depart_sec, metro_key, facility_id, feed_id, end_stop_id AS stop_id, min(end_sec) AS at_sec
    FROM walked JOIN rides USING (timetable, metro_key, feed_id, stop_id)
    WHERE departure_sec >= walked.at_sec AND end_sec <= depart_sec + 3600 GROUP BY 1, 2, 3, 4, 5, 6
), changed AS MATERIALIZED (
    FROM rode
    UNION ALL
    SELECT timetable, depart_sec, rode.metro_key, facility_id, to_feed_id, to_stop_id, min(at_sec + walk_sec)
    FROM rode JOIN $stop_footpaths f ON f.metro_key = rode.metro_key AND from_feed_id = feed_id AND from_stop_id = stop_id
    GROUP BY 1, 2, 3, 4, 5, 6
), ends AS (
    SELECT *, 0 AS legs FROM walked
    UNION ALL SELECT *, 1 FROM changed
    UNION ALL SELECT timetable, depart_sec, metro_key, facility_id, feed_id, end_stop_id, end_sec, 2
              FROM changed JOIN rides USING (timetable, metro_key, feed_id, stop_id) WHERE departure_sec >= at_sec
)
SELECT timetable, depart_sec, metro_key, facility_id, feed_id, stop_id,
       min(at_sec)::INT AS arrival_sec, arg_min(legs, at_sec * 3 + legs) AS rides
FROM ends WHERE at_sec <= depart_sec + 3600 GROUP BY ALL
