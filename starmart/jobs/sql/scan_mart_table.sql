SELECT * FROM stored_fact
