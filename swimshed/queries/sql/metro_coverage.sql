SELECT * EXCLUDE (position, cbsa_name, layer_name, pool_name, club_name, cbsa_mhi),
       CASE WHEN population_pct IS NOT NULL THEN rank() OVER (ORDER BY population_pct DESC NULLS LAST) END::INT
           AS coverage_rank
FROM $report_figures WHERE layer_name = 'cbsa'
