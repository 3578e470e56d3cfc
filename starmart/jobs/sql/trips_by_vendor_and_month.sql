SELECT vendorid, strftime(pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS trip_count
FROM stored_fact GROUP BY vendorid, pickup_month
