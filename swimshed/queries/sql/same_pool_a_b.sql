a.metro_key = b.metro_key
    AND a.club_name IS NOT DISTINCT FROM b.club_name AND a.pool_name IS NOT DISTINCT FROM b.pool_name
