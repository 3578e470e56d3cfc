SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid, store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, source_file, row_index, CAST(NULL AS DOUBLE) AS cbd_congestion_fee
FROM trip_records
UNION ALL
SELECT CAST(vendorid AS BIGINT) AS vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance, CAST(ratecodeid AS DOUBLE) AS ratecodeid, store_and_fwd_flag, CAST(pulocationid AS BIGINT) AS pulocationid, CAST(dolocationid AS BIGINT) AS dolocationid, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, source_file, row_index, cbd_congestion_fee AS cbd_congestion_fee
FROM trip_records_v2
