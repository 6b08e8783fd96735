SELECT metro_key, facility_id, lon, lat, 64800 AS arrival_sec, true AS is_origin FROM $origins
UNION ALL
SELECT metro_key, facility_id, lon, lat, arrival_sec, false
FROM $reach_with_transfers JOIN $located_stops USING (metro_key, feed_id, stop_id)
