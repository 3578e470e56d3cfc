SELECT source_file, row_index, count(*) AS copies FROM trip_records
GROUP BY source_file, row_index HAVING count(*) > 1
