SELECT DISTINCT metro_key, feed_id, stop_id, stop_lon AS lon, stop_lat AS lat
FROM gtfs_stops WHERE stop_lon IS NOT NULL AND stop_lat IS NOT NULL
