SELECT geoid, metro_key, centre_x AS lon, centre_y AS lat FROM $listed_outlines JOIN $tract_measures USING (geoid)
