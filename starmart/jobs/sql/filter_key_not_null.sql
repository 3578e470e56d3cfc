SELECT pulocationid, dolocationid FROM trip_records
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
