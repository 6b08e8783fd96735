SELECT t.*, p.geoid IS NOT NULL AS reached, coalesce(population_est, 0) AS covered
FROM $listed_tracts t LEFT JOIN $apportion_pieces p ON p.metro_key = t.metro_key AND p.geoid = t.geoid
