SELECT metro_key, facility_id, club_name, pool_name,
       coalesce(club_name, 'None') || '_' || coalesce(pool_name, 'None') AS label, lon, lat
FROM $distinct_pools a
WHERE NOT EXISTS (SELECT 1 FROM catchments b WHERE $same_pool_a_b)
