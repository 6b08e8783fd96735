SELECT metro_key, geoid, population_est, population_white_est, population_black_est, population_latino_est,
       above_cbsa_mhi, population_mhi_weight
FROM $piece_estimates
