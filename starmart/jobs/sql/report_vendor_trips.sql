SELECT vendorid, CASE WHEN vendorid = 1 THEN 'Creative Mobile Technologies,vendor' ELSE 'VeriFone Inc.' END AS vendor_label, count(*) AS trip_count
FROM stored_fact GROUP BY vendorid
