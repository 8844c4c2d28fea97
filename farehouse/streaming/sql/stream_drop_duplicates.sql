SELECT tpep_pickup_datetime::DATE AS fecha, count(*) AS records
FROM (
    SELECT * EXCLUDE (_anio, _mes) FROM raw
    UNION
    SELECT * EXCLUDE (_anio, _mes, delivered_at) FROM resent
)
GROUP BY ALL
