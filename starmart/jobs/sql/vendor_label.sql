SELECT DISTINCT vendorid, CASE WHEN vendorid = 1 THEN 'Creative Mobile Technologies,vendor' ELSE 'VeriFone Inc.' END AS vendor_label FROM trip_records
