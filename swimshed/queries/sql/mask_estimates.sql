WITH shares AS (
    SELECT p.*, t.metro_key AS home, median_household_income,
           list_transform(
               [population, population_white, population_black, population_hispanic_latino,
                population_american_indian_ak_native, population_asian, population_native_hawaiian_pacific_islander,
                population_other_race, population_two_or_more_races],
               lambda n: CASE WHEN aland = 0 THEN n ELSE least(n, round_even(n * (area_m2 / aland), 0)) END::BIGINT
           ) AS people
    FROM $mask_pieces p JOIN $listed_tracts t USING (geoid)
)
SELECT *, people[1] AS population_est, people[2] AS population_white_est, people[3] AS population_black_est,
       people[4] AS population_latino_est
FROM shares
