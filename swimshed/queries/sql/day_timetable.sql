SELECT * EXCLUDE (service_id)
FROM $sound_calls SEMI JOIN (FROM $service_days WHERE service_date = DATE '2025-04-02')
USING (metro_key, feed_id, service_id)
