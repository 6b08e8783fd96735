WITH hits AS (
    SELECT facility_id, geoid
    FROM $facility_points
    JOIN $tract_measures ON lon BETWEEN xmin AND xmax AND lat BETWEEN ymin AND ymax
    JOIN $tract_edges ON id = geoid
    GROUP BY facility_id, geoid HAVING $edges_cover_point
)
SELECT facility_id, geoid, cbsa_title,
       CASE WHEN median_household_income >= 0 THEN median_household_income END AS median_household_income,
       coalesce(metro_name = cbsa_title, false) AS name_matches
FROM facilities
LEFT JOIN (SELECT facility_id, min(geoid) AS geoid FROM hits GROUP BY facility_id) USING (facility_id)
LEFT JOIN tract_shapes USING (geoid)
LEFT JOIN county_metro USING (statefp, countyfp)
LEFT JOIN tract_demographics USING (geoidfq)
