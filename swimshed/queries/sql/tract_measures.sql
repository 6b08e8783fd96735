WITH edges AS $tract_edges SELECT id AS geoid, * EXCLUDE (id) FROM $shape_measures
