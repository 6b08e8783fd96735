SELECT * FROM $pools_by_metro WHERE lon IS NOT NULL AND lat IS NOT NULL
