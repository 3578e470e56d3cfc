SELECT vendorid, count(*) AS trip_count FROM stored_fact GROUP BY vendorid
