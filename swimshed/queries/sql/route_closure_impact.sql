WITH every_call AS MATERIALIZED (FROM $day_timetable WHERE departure_sec >= 64800 AND arrival_sec <= 68400),
closures AS MATERIALIZED (
    SELECT *, row_number() OVER () AS timetable
    FROM (SELECT DISTINCT metro_key, feed_id, route_id FROM every_call WHERE route_id IS NOT NULL)
), calls AS (
    SELECT c.*, timetable FROM every_call c JOIN closures x USING (metro_key)
    WHERE c.feed_id != x.feed_id OR c.route_id IS DISTINCT FROM x.route_id
), scenarios AS (SELECT metro_key, timetable, 64800 AS depart_sec FROM closures),
baseline AS (SELECT * FROM scenarios JOIN $reach_with_transfers USING (metro_key)),
impacts AS (
    SELECT timetable, count(DISTINCT facility_id) AS pools_affected, count(*) - count(r.arrival_sec) AS lost_pairs,
           count(r.arrival_sec) AS delayed_pairs, coalesce(sum(r.arrival_sec - b.arrival_sec), 0)::BIGINT AS delay_sec
    FROM baseline b LEFT JOIN $scenario_reach r USING (timetable, metro_key, facility_id, feed_id, stop_id)
    WHERE r.arrival_sec IS DISTINCT FROM b.arrival_sec GROUP BY timetable
)
SELECT * EXCLUDE (timetable) FROM closures JOIN impacts USING (timetable)
