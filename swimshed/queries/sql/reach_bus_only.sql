WITH every_call AS $day_timetable,
calls AS (
    SELECT *, 'all' AS timetable FROM every_call
    UNION ALL
    SELECT *, 'bus' FROM every_call SEMI JOIN (FROM gtfs_routes WHERE route_type = 3) USING (metro_key, feed_id, route_id)
), scenarios AS (SELECT metro_key, unnest(['all', 'bus']) AS timetable, 64800 AS depart_sec FROM metros),
reached AS MATERIALIZED $scenario_reach
SELECT metro_key, facility_id, count(a.arrival_sec) AS stop_count, count(b.arrival_sec) AS bus_stop_count,
       count(nullif(b.arrival_sec, a.arrival_sec)) AS delayed_stops,
       coalesce(sum(b.arrival_sec - a.arrival_sec), 0)::BIGINT AS delay_sec
FROM $origins
LEFT JOIN (FROM reached WHERE timetable = 'all') a USING (metro_key, facility_id)
LEFT JOIN (FROM reached WHERE timetable = 'bus') b USING (metro_key, facility_id, feed_id, stop_id)
GROUP BY ALL
