-- The last walks from all of a metro's pools and the stops they reach, each as a catchment of its own.
WITH centres AS (
    SELECT metro_key, s.lon, s.lat, 1.4e0 * (68400 - min(arrival_sec)) AS r
    FROM $distinct_pools JOIN $last_walk_starts s USING (metro_key, facility_id) GROUP BY ALL HAVING r > 0
)
SELECT row_number() OVER (ORDER BY metro_key, lon, lat) AS catchment_id, metro_key,
       NULL::VARCHAR AS club_name, NULL::VARCHAR AS pool_name, NULL::TIMESTAMP AS written_at,
       json_object('type', 'Polygon', 'coordinates', [list_transform(range(33), lambda k: [
           lon + r * cos(k % 32 * pi() / 16) / (111195 * cos(radians(lat))),
           lat + r * sin(k % 32 * pi() / 16) / 111195])])::VARCHAR AS geometry
FROM centres
