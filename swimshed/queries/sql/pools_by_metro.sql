SELECT metro_key, facility_id, club_name, pool_name, lon, lat
FROM metros JOIN $facility_points ON starts_with(metro_name, name_prefix)
