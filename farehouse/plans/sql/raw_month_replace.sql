SELECT
    _anio AS anio,
    _mes AS mes,
    delivered_at,
    count(*) AS filas,
    min(tpep_pickup_datetime) AS fecha_min,
    max(tpep_pickup_datetime) AS fecha_max,
    coalesce(sum(try_cast(total_amount::VARCHAR AS DECIMAL(8, 2))), 0)::DECIMAL(20, 2) AS billed
FROM (FROM raw ANTI JOIN resent USING (_anio, _mes) UNION ALL BY NAME FROM newest_resent)
GROUP BY ALL
