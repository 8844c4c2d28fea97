SELECT * FROM raw
WHERE tpep_pickup_datetime BETWEEN TIMESTAMP '2023-01-01' AND TIMESTAMP '2024-12-31'
