SELECT vendorid, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trip_count,
       CAST(avg(trip_distance) AS DOUBLE) AS avg_distance
FROM stored_fact
GROUP BY vendorid, pickup_hour
