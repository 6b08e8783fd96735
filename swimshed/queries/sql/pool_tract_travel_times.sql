WITH starts AS MATERIALIZED $last_walk_starts,
targets AS MATERIALIZED (SELECT *, floor(lat * 20) + unnest([-1, 0, 1]) AS band FROM $tract_centres),
walks AS (
    SELECT a.metro_key, facility_id, geoid, is_origin, arrival_sec - 64800 + ceil($distance_a_b / 1.4)::INT AS seconds
    FROM starts a JOIN targets b ON floor(a.lat * 20) = band AND abs(a.lon - b.lon) < 0.3
)
SELECT metro_key, facility_id, geoid, min(seconds) AS travel_sec,
       coalesce(min(seconds) FILTER (is_origin) = min(seconds), false) AS walk_only
FROM walks WHERE seconds <= 3600 GROUP BY ALL
