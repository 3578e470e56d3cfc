WITH usual AS (
  SELECT pulocationid, dolocationid, CAST(quantile_disc(fare_amount, 0.5) AS DECIMAL(38,3)) AS lower_fare,
         -quantile_disc(-fare_amount, 0.5) AS upper_fare
  FROM stored_fact GROUP BY pulocationid, dolocationid
),
priced AS (
  SELECT f.*, CAST(CAST(lower_fare + upper_fare AS DECIMAL(30,4)) * 0.5 AS DECIMAL(38,4)) AS usual_fare
  FROM stored_fact f JOIN usual USING (pulocationid, dolocationid)
),
spread AS (
  SELECT pulocationid, dolocationid,
         CAST(CAST(quantile_disc(abs(fare_amount - usual_fare), 0.5) - quantile_disc(-abs(fare_amount - usual_fare), 0.5) AS DECIMAL(30,4)) * 0.5
              AS DECIMAL(38,5)) AS usual_deviation
  FROM priced GROUP BY pulocationid, dolocationid
)
SELECT pickup_datetime, dropoff_datetime, pulocationid, dolocationid, vendorid, ratecodeid, payment_type, fare_amount, usual_fare, usual_deviation
FROM priced JOIN spread USING (pulocationid, dolocationid)
WHERE abs(fare_amount - usual_fare) > 5 * usual_deviation
