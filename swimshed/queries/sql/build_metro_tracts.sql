SELECT statefp, countyfp, geoid, tract_name, population, population_white, population_black,
       population_american_indian_ak_native, population_asian, population_native_hawaiian_pacific_islander,
       population_other_race, population_two_or_more_races, population_hispanic_latino,
       median_household_income, aland, awater, cbsa_title, geometry
FROM $listed_tracts
