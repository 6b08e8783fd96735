SELECT metro_key, count(*) - count(label) AS pools_done, count(*) AS pools_total
FROM $distinct_pools LEFT JOIN $pending_pools USING (metro_key, facility_id) GROUP BY metro_key
