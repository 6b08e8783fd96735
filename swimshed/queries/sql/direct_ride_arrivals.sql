WITH calls AS (SELECT *, 0 AS timetable FROM $day_timetable)
SELECT metro_key, facility_id, feed_id, end_stop_id AS stop_id, min(end_sec) AS arrival_sec,
       count(DISTINCT trip_id) AS trip_count
FROM $walk_access w JOIN $ride_options USING (metro_key, feed_id, stop_id)
WHERE departure_sec >= w.arrival_sec AND end_sec <= 68400 GROUP BY 1, 2, 3, 4
