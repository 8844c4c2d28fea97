SELECT * FROM raw ORDER BY tpep_pickup_datetime, COLUMNS(*) LIMIT 5
