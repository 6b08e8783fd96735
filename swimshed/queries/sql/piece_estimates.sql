WITH touches AS MATERIALIZED $touches,
masks AS (SELECT 0 AS mask, 1 AS depth, 0 AS member, catchment_id FROM catchments)
SELECT e.*, coalesce(median_household_income > cbsa_mhi, false)::INT AS above_cbsa_mhi,
       population_est * above_cbsa_mhi AS population_mhi_weight
FROM $mask_estimates e JOIN metros USING (metro_key)
