SELECT pickup_datetime, dropoff_datetime, pulocationid, dolocationid, vendorid, ratecodeid, payment_type, count(*) AS occurrences
FROM stored_fact
GROUP BY pickup_datetime, dropoff_datetime, pulocationid, dolocationid, vendorid, ratecodeid, payment_type
HAVING count(*) > 1 OR pickup_datetime IS NULL OR dropoff_datetime IS NULL OR pulocationid IS NULL OR dolocationid IS NULL OR vendorid IS NULL OR ratecodeid IS NULL OR payment_type IS NULL
