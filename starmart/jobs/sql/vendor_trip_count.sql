SELECT vendorid, count(*) AS course_count FROM stored_fact GROUP BY vendorid
