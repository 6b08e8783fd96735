-- Each distinct pool with the area and bounds of the union of its walking discs.
WITH pools AS MATERIALIZED (SELECT *, row_number() OVER () AS area FROM $distinct_pools),
centres AS MATERIALIZED (
    SELECT area, row_number() OVER () AS shape_id, s.lon, s.lat, 1.4e0 * (68400 - arrival_sec) AS r
    FROM pools JOIN $last_walk_starts s USING (metro_key, facility_id)
), corners AS (
    SELECT area, shape_id, k, lon + r * cos(k * pi() / 16) / (111195 * cos(radians(lat))) AS x,
           lat + r * sin(k * pi() / 16) / 111195 AS y
    FROM (SELECT *, unnest(range(32)) AS k FROM centres a
          WHERE r > 0 AND NOT EXISTS (FROM centres b WHERE a.area = b.area AND $distance_a_b + a.r < 0.99 * b.r))
), member_edges AS MATERIALIZED (
    SELECT area, 1 AS min_weight, 0 AS member, 1 AS weight, shape_id, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2
    FROM corners a JOIN corners b USING (area, shape_id) WHERE b.k = (a.k + 1) % 32
), borders AS $covered_border
SELECT metro_key, facility_id, club_name, pool_name, lat, lon, stop_count, size AS area_deg2, xmin, ymin, xmax, ymax
FROM pools JOIN $enclosed_area USING (area)
JOIN (SELECT area, count(*) - 1 AS stop_count FROM centres GROUP BY area) USING (area)
