SELECT vendorid, CASE WHEN vendorid = 1 THEN 'Creative Mobile Technologies,vendor' ELSE 'VeriFone Inc.' END AS vendor_label, CASE WHEN vendorid = 1 THEN 'blue' ELSE 'orange' END AS colour,
       CAST(avg(CASE WHEN vendorid IN (1, 2) THEN trip_distance END) AS DOUBLE) AS avg_distance,
       count(*) AS trip_count
FROM stored_fact GROUP BY vendorid
