SELECT
    _anio, _mes, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
    passenger_count, trip_distance, fare_amount, total_amount, reasons
FROM judged
WHERE reasons != ''
