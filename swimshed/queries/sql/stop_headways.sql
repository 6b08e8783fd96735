WITH leaving AS (
    SELECT * FROM $day_timetable
    JOIN (SELECT DISTINCT metro_key, feed_id, trip_id, direction_id FROM gtfs_trips) USING (metro_key, feed_id, trip_id)
    QUALIFY stop_sequence < max(stop_sequence) OVER (PARTITION BY metro_key, feed_id, trip_id)
), gaps AS (
    SELECT *, departure_sec - lag(departure_sec) OVER (
        PARTITION BY metro_key, feed_id, stop_id, route_id, direction_id ORDER BY departure_sec) AS gap
    FROM leaving
)
SELECT metro_key, feed_id, stop_id, route_id, direction_id, count(*) AS departures,
       min(departure_sec) AS first_sec, max(departure_sec) AS last_sec,
       count_if(departure_sec BETWEEN 64800 AND 68400)::BIGINT AS evening_departures,
       median(gap::DOUBLE) AS median_gap_sec, max(gap) AS max_gap_sec
FROM gaps GROUP BY ALL
