SELECT metro_key,
       (row_number() OVER (PARTITION BY metro_key ORDER BY population_est DESC, club_name, pool_name))::INT AS place,
       club_name, pool_name, population_est, population_pct, pct_over_cbsa_mhi
FROM $report_figures WHERE layer_name = 'pool' QUALIFY place <= 5
