WITH sizes AS (
    SELECT cbsa_title, coalesce(sum(population), 0)::BIGINT AS population
    FROM county_metro JOIN tract_shapes USING (statefp, countyfp) LEFT JOIN tract_demographics USING (geoidfq)
    WHERE cbsa_type = 'Metropolitan Statistical Area' AND cbsa_title IS NOT NULL
    GROUP BY cbsa_title
), ranked AS (
    SELECT *, (row_number() OVER (ORDER BY population DESC, cbsa_title))::INT AS size_rank,
           (SELECT count(DISTINCT club_name) FROM facilities WHERE metro_name = cbsa_title) AS club_count
    FROM sizes
)
SELECT *, club_count >= 2 AS eligible, cbsa_title IN (SELECT cbsa_title FROM metros) AS listed
FROM ranked WHERE size_rank <= 50
