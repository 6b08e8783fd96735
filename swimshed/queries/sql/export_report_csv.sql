SELECT * EXCLUDE (metro_key) REPLACE (
    nullif(cbsa_name, '') AS cbsa_name, nullif(pool_name, '') AS pool_name, nullif(club_name, '') AS club_name)
FROM $report_figures
