SELECT metro_key, cbsa_title,
       coalesce(name_override, CASE WHEN cbsa_title LIKE '%-%' THEN split_part(cbsa_title, '-', 1)
                                    ELSE upper(metro_key[1]) || lower(metro_key[2:]) END) AS cbsa_name,
       cbsa_mhi, metro_ord
FROM metros
