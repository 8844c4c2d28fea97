SELECT * FROM raw
WHERE year(tpep_pickup_datetime) IN (2023, 2024)
    AND tpep_dropoff_datetime - tpep_pickup_datetime BETWEEN INTERVAL 1 MINUTE AND INTERVAL 5 HOUR
    AND trip_distance BETWEEN 0.1 AND 200
    AND fare_amount BETWEEN 1 AND 1000
    AND passenger_count BETWEEN 1 AND 8
    AND total_amount > 0
    AND pulocationid IS NOT NULL
    AND dolocationid IS NOT NULL
