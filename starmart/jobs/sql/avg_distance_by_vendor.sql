SELECT vendorid, CAST(avg(trip_distance) AS DOUBLE) AS avg_distance
FROM stored_fact
WHERE vendorid IN (1, 2)
GROUP BY vendorid
