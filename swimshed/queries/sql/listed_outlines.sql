-- The tracts of the listed metros, with their own metro.
SELECT s.*, m.metro_key, m.cbsa_title, m.cbsa_mhi
FROM tract_shapes s
JOIN county_metro c ON c.statefp = s.statefp AND c.countyfp = s.countyfp
JOIN metros m ON m.cbsa_title = c.cbsa_title
