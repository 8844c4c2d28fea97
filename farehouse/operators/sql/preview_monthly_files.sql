SELECT
    _anio AS anio,
    _mes AS mes,
    row_number() OVER (
        PARTITION BY _anio, _mes
        ORDER BY
            tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, total_amount
    )::INT AS place,
    tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, total_amount
FROM raw
QUALIFY place <= 5
