SELECT 'vendor_trips' AS report, vendorid AS code, CASE WHEN vendorid = 1 THEN 'Creative Mobile Technologies,vendor' ELSE 'VeriFone Inc.' END AS label,
       CAST(NULL AS VARCHAR) AS legend, CAST(NULL AS VARCHAR) AS colour, CAST(NULL AS DOUBLE) AS avg_distance,
       count(*) AS trip_count
FROM stored_fact GROUP BY vendorid
UNION ALL
SELECT 'payment_mix', payment_type, CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE ' ' END,
       'Méthode de Paiement ' || CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE ' ' END,
       NULL, NULL, count(*)
FROM stored_fact GROUP BY payment_type
UNION ALL
SELECT 'vendor_comparison', vendorid, CASE WHEN vendorid = 1 THEN 'Creative Mobile Technologies,vendor' ELSE 'VeriFone Inc.' END, NULL, CASE WHEN vendorid = 1 THEN 'blue' ELSE 'orange' END,
       CAST(avg(CASE WHEN vendorid IN (1, 2) THEN trip_distance END) AS DOUBLE), count(*)
FROM stored_fact GROUP BY vendorid
