SELECT catchment_id, metro_key, geoid, home = metro_key AS own_metro
FROM $listed_catchments LEFT JOIN $touches USING (catchment_id, metro_key)
