SELECT metro_key, facility_id, feed_id, stop_id, $distance_a_b AS distance_m,
       ceil(distance_m / 1.4)::INT AS walk_sec, 64800 + walk_sec AS arrival_sec
FROM $origins a JOIN $located_stops b USING (metro_key) WHERE walk_sec <= 1200
