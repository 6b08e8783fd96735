WITH weekly AS (
    SELECT *, unnest(generate_series(try_strptime(start_date, '%Y%m%d'), try_strptime(end_date, '%Y%m%d'),
                                     INTERVAL 1 DAY))::DATE AS service_date
    FROM gtfs_calendar WHERE start_date SIMILAR TO '[0-9]{8}' AND end_date SIMILAR TO '[0-9]{8}'
), exceptions AS (
    SELECT *, try_strptime(exception_date, '%Y%m%d')::DATE AS service_date
    FROM gtfs_calendar_dates WHERE exception_date SIMILAR TO '[0-9]{8}' AND service_date IS NOT NULL
)
(SELECT metro_key, feed_id, service_id, service_date FROM weekly
 WHERE [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(service_date)] = 1
 UNION SELECT metro_key, feed_id, service_id, service_date FROM exceptions WHERE exception_type = 1)
EXCEPT SELECT metro_key, feed_id, service_id, service_date FROM exceptions WHERE exception_type = 2
