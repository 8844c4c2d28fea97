SELECT *, strftime(tpep_pickup_datetime, '%Y-%m') AS periodo
FROM raw
WHERE year(tpep_pickup_datetime) IN (2023, 2024)
