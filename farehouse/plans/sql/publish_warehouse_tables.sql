SELECT
    tabla, year(pickup)::INT AS anio, month(pickup)::INT AS mes,
    count(*) AS filas_sql, count(*) AS filas_files
FROM (
    SELECT 'raw.viajes_taxi_amarillo' AS tabla, tpep_pickup_datetime AS pickup FROM redelivered
    UNION ALL
    SELECT 'clean.fact_viajes', tpep_pickup_datetime FROM rebuilt_fact
)
GROUP BY ALL
