-- The usable calls of all trips whose times never decrease, whatever their days.
WITH usable AS (
    SELECT *, departure_sec < arrival_sec OR coalesce(arrival_sec < lag(departure_sec) OVER (
        PARTITION BY metro_key, feed_id, trip_id ORDER BY stop_sequence), false) AS backward
    FROM $parsed_calls SEMI JOIN $located_stops USING (metro_key, feed_id, stop_id) WHERE arrival_sec IS NOT NULL
)
SELECT metro_key, feed_id, trip_id, stop_sequence, stop_id, route_id, arrival_sec, departure_sec, service_id
FROM usable JOIN (SELECT DISTINCT * FROM gtfs_trips) USING (metro_key, feed_id, trip_id)
QUALIFY NOT bool_or(backward) OVER (PARTITION BY metro_key, feed_id, trip_id)
