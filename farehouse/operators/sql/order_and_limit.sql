SELECT total_amount, tpep_pickup_datetime, tpep_dropoff_datetime, vendorid
FROM raw
ORDER BY ALL
LIMIT 100
