WITH charges AS (
  SELECT DISTINCT ON (source_file, row_index) source_file, row_index, vendorid, pulocationid, dolocationid,
         tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff, CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,3)) AS total_amount
  FROM trip_records
  WHERE vendorid IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
    AND tpep_dropoff_datetime IS NOT NULL AND CAST(total_amount AS VARCHAR) NOT ILIKE '%nan' AND total_amount > 0
)
SELECT a.source_file, a.row_index, a.total_amount,
       arg_min(b.source_file, (b.source_file, b.row_index)) AS first_file,
       arg_min(b.row_index, (b.source_file, b.row_index)) AS first_row,
       arg_min(b.total_amount, (b.source_file, b.row_index)) AS first_total
FROM charges a JOIN charges b USING (vendorid, pulocationid, dolocationid)
WHERE (b.source_file, b.row_index) < (a.source_file, a.row_index)
  AND b.pickup BETWEEN a.pickup - INTERVAL 60 SECOND AND a.pickup + INTERVAL 60 SECOND
  AND b.dropoff BETWEEN a.dropoff - INTERVAL 60 SECOND AND a.dropoff + INTERVAL 60 SECOND
  AND abs(a.total_amount - b.total_amount) <= 1
GROUP BY a.source_file, a.row_index, a.total_amount
