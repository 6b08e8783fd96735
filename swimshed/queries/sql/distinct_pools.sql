SELECT * FROM $origins QUALIFY facility_id = min(facility_id) OVER (PARTITION BY metro_key, club_name, pool_name)
