SELECT metro_key, (departure_sec // 3600)::INT AS service_hour, count(*) AS call_count,
       count(DISTINCT (feed_id, trip_id)) AS trips, count(DISTINCT (feed_id, stop_id)) AS stops
FROM $day_timetable GROUP BY metro_key, ROLLUP (service_hour)
