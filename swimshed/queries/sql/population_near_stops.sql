WITH served AS (
    SELECT * FROM $located_stops SEMI JOIN (FROM $day_timetable WHERE departure_sec BETWEEN 64800 AND 68400)
    USING (metro_key, feed_id, stop_id)
), near AS (SELECT DISTINCT geoid FROM $tract_centres a JOIN served b USING (metro_key) WHERE $distance_a_b <= 1680)
SELECT metro_key, count(geoid) AS tracts_near, coalesce(sum(t.population), 0)::BIGINT AS population_near,
       100 * population_near / nullif(min(m.population), 0) AS population_pct
FROM $metro_totals m LEFT JOIN (FROM $listed_tracts JOIN near USING (geoid)) t USING (metro_key)
GROUP BY metro_key
