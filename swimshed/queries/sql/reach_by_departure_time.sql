WITH calls AS (SELECT *, 0 AS timetable FROM $day_timetable),
scenarios AS (SELECT metro_key, 0 AS timetable, unnest(generate_series(61200, 68400, 600))::INT AS depart_sec FROM metros)
SELECT metro_key, facility_id, depart_sec, count(stop_id) AS stop_count, avg(arrival_sec - depart_sec) AS mean_travel_sec
FROM $origins JOIN scenarios USING (metro_key) LEFT JOIN $scenario_reach USING (metro_key, facility_id, depart_sec)
GROUP BY ALL
