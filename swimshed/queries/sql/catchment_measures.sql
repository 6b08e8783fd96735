WITH edges AS $catchment_edges SELECT id AS catchment_id, * EXCLUDE (id) FROM $shape_measures
