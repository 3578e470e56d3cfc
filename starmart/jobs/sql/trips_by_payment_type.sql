SELECT payment_type, count(*) AS trip_count FROM stored_fact GROUP BY payment_type
