SELECT
    _anio AS anio,
    _mes AS mes,
    count(*) AS filas,
    count(*) - count(tpep_pickup_datetime) AS nulos_pickup,
    count(*) - count(airport_fee) AS nulos_airport_fee,
    min(tpep_pickup_datetime) AS fecha_min,
    max(tpep_pickup_datetime) AS fecha_max
FROM feeds
GROUP BY ALL
