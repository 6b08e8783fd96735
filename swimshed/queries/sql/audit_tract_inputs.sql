SELECT geoidfq, 'no_demographics' AS issue FROM tract_shapes ANTI JOIN tract_demographics USING (geoidfq)
UNION ALL SELECT geoidfq, 'no_shape' FROM tract_demographics ANTI JOIN tract_shapes USING (geoidfq)
UNION ALL SELECT geoidfq, 'no_geometry' FROM tract_shapes WHERE coalesce(len(flatten(flatten(geometry))), 0) = 0
UNION ALL SELECT geoidfq, 'people_without_land' FROM tract_shapes JOIN tract_demographics USING (geoidfq)
          WHERE aland = 0 AND population > 0
UNION ALL SELECT geoidfq, 'missing_count' FROM tract_demographics
          WHERE population + population_white + population_black + population_hispanic_latino IS NULL
UNION ALL SELECT geoidfq, 'unknown_income' FROM tract_demographics WHERE coalesce(median_household_income, -1) < 0
UNION ALL SELECT geoidfq, 'group_exceeds_total' FROM tract_demographics
          WHERE population < greatest(population_white, population_black, population_american_indian_ak_native,
              population_asian, population_native_hawaiian_pacific_islander, population_other_race,
              population_two_or_more_races, population_hispanic_latino)
