WITH pools AS $pools_by_metro
SELECT catchment_id, 'unlisted_metro' AS issue FROM catchments ANTI JOIN metros USING (metro_key)
UNION SELECT catchment_id, 'missing_name' FROM catchments WHERE club_name IS NULL OR pool_name IS NULL
UNION SELECT catchment_id, 'no_shape' FROM catchments ANTI JOIN $catchment_measures USING (catchment_id)
UNION SELECT a.catchment_id, 'repeat' FROM catchments a JOIN catchments b ON $same_pool_a_b
      WHERE b.catchment_id < a.catchment_id AND a.geometry IS NOT DISTINCT FROM b.geometry
UNION SELECT a.catchment_id, 'superseded' FROM catchments a JOIN catchments b ON $same_pool_a_b
      WHERE b.written_at > a.written_at
UNION SELECT catchment_id, 'unknown_pool' FROM catchments a ANTI JOIN pools b ON $same_pool_a_b
UNION SELECT catchment_id, 'moved' FROM catchments a JOIN pools b ON $same_pool_a_b
      GROUP BY catchment_id HAVING min($distance_a_b) > 100
