WITH totals AS (
    SELECT metro_key, group_name, sum(people) AS people
    FROM (UNPIVOT $listed_tracts ON COLUMNS('^population') INTO NAME group_name VALUE people)
    GROUP BY metro_key, group_name
), names AS (
    SELECT DISTINCT metro_key, unnest(range(1, 10)) AS place, unnest([
        'population', 'population_white', 'population_black', 'population_hispanic_latino',
        'population_american_indian_ak_native', 'population_asian', 'population_native_hawaiian_pacific_islander',
        'population_other_race', 'population_two_or_more_races']) AS group_name
    FROM $listed_catchments
), sums AS (
    SELECT metro_key, group_name, coalesce(min(totals.people), 0)::BIGINT AS group_total,
           coalesce(sum(p.people[place]), 0)::BIGINT AS group_est, 100 * group_est / nullif(group_total, 0) AS group_pct
    FROM names LEFT JOIN totals USING (metro_key, group_name) LEFT JOIN $piece_estimates p USING (metro_key)
    GROUP BY metro_key, group_name
)
SELECT g.*, g.group_pct / nullif(everyone.group_pct, 0) AS parity
FROM sums g JOIN sums everyone ON everyone.metro_key = g.metro_key AND everyone.group_name = 'population'
