SELECT metro_key, (row_number() OVER (PARTITION BY metro_key ORDER BY population - covered DESC, geoid))::INT AS place,
       geoid, population, median_household_income, population - covered AS uncovered
FROM $covered_tracts WHERE median_household_income BETWEEN 0 AND cbsa_mhi AND population > covered
QUALIFY place <= 20
