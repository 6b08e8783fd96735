-- Every way to ride between two calls of one trip in a table `calls`, which is keyed by `timetable`.
SELECT timetable, metro_key, feed_id, trip_id, a.route_id, a.stop_id, a.departure_sec,
       b.stop_id AS end_stop_id, b.arrival_sec AS end_sec
FROM calls a JOIN calls b USING (timetable, metro_key, feed_id, trip_id)
WHERE a.stop_sequence < b.stop_sequence AND a.departure_sec >= 61200 AND b.arrival_sec <= 72000
