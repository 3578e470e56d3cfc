SELECT * FROM stored_fact WHERE vendorid IN (1, 2)
