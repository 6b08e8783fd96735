SELECT geoid, (row_number() OVER (PARTITION BY geoid ORDER BY distance_m, facility_id))::INT AS nearness,
       facility_id, distance_m
FROM (SELECT geoid, facility_id, $distance_a_b AS distance_m FROM $tract_centres a JOIN $facility_points b
      ON b.lon IS NOT NULL)
QUALIFY nearness <= 3
