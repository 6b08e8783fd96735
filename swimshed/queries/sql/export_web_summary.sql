SELECT position, layer_name, coalesce(club_name, '') AS club_name, coalesce(pool_name, '') AS pool_name,
       cbsa_name, population_pct
FROM $report_figures
