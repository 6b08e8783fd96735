WITH calls AS (SELECT *, 0 AS timetable FROM $day_timetable),
scenarios AS (SELECT metro_key, 0 AS timetable, 64800 AS depart_sec FROM metros)
SELECT * EXCLUDE (timetable, depart_sec) FROM $scenario_reach
