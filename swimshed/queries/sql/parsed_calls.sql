-- The distinct calls, with one valid time standing in for both.
WITH parsed AS (
    SELECT *, list_transform([trim(arrival_time, ' '), trim(departure_time, ' ')], lambda clock:
        CASE WHEN clock SIMILAR TO '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]'
             THEN clock[:-7]::INT * 3600 + clock[-5:-4]::INT * 60 + clock[-2:]::INT END) AS seconds
    FROM (SELECT DISTINCT * FROM gtfs_stop_times)
)
SELECT *, coalesce(seconds[1], seconds[2]) AS arrival_sec, coalesce(seconds[2], seconds[1]) AS departure_sec FROM parsed
