WITH scenarios AS (
    SELECT metro_key, DATE '2025-03-31' + unnest(range(7))::INT AS timetable, 64800 AS depart_sec FROM metros
), calls AS (
    SELECT *, service_date AS timetable FROM $sound_calls JOIN $service_days USING (metro_key, feed_id, service_id)
    WHERE service_date IN (SELECT timetable FROM scenarios)
)
SELECT metro_key, facility_id, timetable AS service_date, count(stop_id) AS stop_count,
       avg(arrival_sec - 64800) AS mean_travel_sec
FROM $origins JOIN scenarios USING (metro_key) LEFT JOIN $scenario_reach USING (metro_key, facility_id, timetable)
GROUP BY ALL
