WITH trips AS (
  SELECT pickup_datetime, dropoff_datetime, pulocationid, dolocationid, vendorid, ratecodeid, payment_type
  FROM stored_fact WHERE dropoff_datetime > pickup_datetime
),
pickups AS (
  SELECT DISTINCT vendorid, pulocationid AS place, pickup_datetime AS next_pickup FROM trips
)
SELECT t.*, next_pickup, CAST(floor((epoch_us(next_pickup) - epoch_us(dropoff_datetime)) / 1000000) AS BIGINT) AS wait_seconds
FROM trips t ASOF LEFT JOIN pickups p ON t.vendorid = p.vendorid AND t.dolocationid = p.place AND t.dropoff_datetime <= p.next_pickup
