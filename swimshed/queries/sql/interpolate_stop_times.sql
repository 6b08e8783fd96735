WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY metro_key, feed_id, trip_id ORDER BY stop_sequence) AS place
    FROM $parsed_calls
), timed AS (SELECT * FROM placed WHERE arrival_sec IS NOT NULL)
SELECT c.metro_key, c.feed_id, c.trip_id, c.stop_sequence, c.stop_id,
       CASE WHEN a.arrival_sec >= d.departure_sec THEN d.departure_sec
            + (a.arrival_sec - d.departure_sec) * (c.place - d.place) // (a.place - d.place) END::INT AS time_sec
FROM placed c
ASOF LEFT JOIN timed d ON d.metro_key = c.metro_key AND d.feed_id = c.feed_id AND d.trip_id = c.trip_id AND c.place > d.place
ASOF LEFT JOIN timed a ON a.metro_key = c.metro_key AND a.feed_id = c.feed_id AND a.trip_id = c.trip_id AND c.place < a.place
WHERE c.arrival_sec IS NULL
