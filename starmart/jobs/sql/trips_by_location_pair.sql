SELECT pulocationid, dolocationid, count(*) AS trip_count
FROM stored_fact
GROUP BY pulocationid, dolocationid
