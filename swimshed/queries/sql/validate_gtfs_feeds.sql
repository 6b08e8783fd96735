WITH calls AS MATERIALIZED $parsed_calls, trips AS (SELECT DISTINCT * FROM gtfs_trips),
backward AS (
    SELECT * FROM calls WHERE arrival_sec IS NOT NULL
    QUALIFY departure_sec < arrival_sec
         OR arrival_sec < lag(departure_sec) OVER (PARTITION BY metro_key, feed_id, trip_id ORDER BY stop_sequence)
), issues AS (
    SELECT metro_key, feed_id, 'repeated_call' AS issue
    FROM (FROM gtfs_stop_times EXCEPT ALL SELECT DISTINCT * FROM gtfs_stop_times)
    UNION ALL SELECT metro_key, feed_id, 'unknown_trip' FROM calls ANTI JOIN trips USING (metro_key, feed_id, trip_id)
    UNION ALL SELECT metro_key, feed_id, 'unknown_stop' FROM calls ANTI JOIN gtfs_stops USING (metro_key, feed_id, stop_id)
    UNION ALL SELECT metro_key, feed_id, 'untimed_call' FROM calls WHERE trim(concat(arrival_time, departure_time), ' ') = ''
    UNION ALL SELECT metro_key, feed_id, 'bad_time' FROM calls
              WHERE trim(arrival_time, ' ') != '' AND seconds[1] IS NULL
                 OR trim(departure_time, ' ') != '' AND seconds[2] IS NULL
    UNION ALL SELECT metro_key, feed_id, 'unknown_route' FROM trips ANTI JOIN gtfs_routes USING (metro_key, feed_id, route_id)
    UNION ALL SELECT metro_key, feed_id, 'unknown_service' FROM trips
              ANTI JOIN gtfs_calendar USING (metro_key, feed_id, service_id)
              ANTI JOIN gtfs_calendar_dates USING (metro_key, feed_id, service_id)
    UNION ALL SELECT metro_key, feed_id, 'trip_without_calls' FROM trips ANTI JOIN calls USING (metro_key, feed_id, trip_id)
    UNION ALL SELECT metro_key, feed_id, 'backward_trip' FROM trips SEMI JOIN backward USING (metro_key, feed_id, trip_id)
    UNION ALL SELECT metro_key, feed_id, 'stop_without_position' FROM (SELECT DISTINCT * FROM gtfs_stops)
              WHERE stop_lat IS NULL OR stop_lon IS NULL
    UNION ALL SELECT metro_key, feed_id, 'bad_date_range' FROM (SELECT DISTINCT * FROM gtfs_calendar)
              WHERE (start_date SIMILAR TO '[0-9]{8}' AND end_date SIMILAR TO '[0-9]{8}'
                     AND try_strptime(start_date, '%Y%m%d') <= try_strptime(end_date, '%Y%m%d')) IS NOT TRUE
)
SELECT metro_key, feed_id, issue, count(*) AS issue_count FROM issues GROUP BY ALL
