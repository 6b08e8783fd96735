WITH stops AS $located_stops
SELECT metro_key, a.feed_id AS from_feed_id, a.stop_id AS from_stop_id, b.feed_id AS to_feed_id, b.stop_id AS to_stop_id,
       $distance_a_b AS distance_m, ceil(distance_m / 1.4)::INT AS walk_sec
FROM stops a JOIN stops b USING (metro_key)
WHERE (a.feed_id != b.feed_id OR a.stop_id != b.stop_id) AND distance_m <= 400
