SELECT
    _anio AS anio,
    _mes AS mes,
    delivered_at,
    count(*) AS filas,
    coalesce(sum(try_cast(total_amount::VARCHAR AS DECIMAL(8, 2))), 0)::DECIMAL(20, 2) AS billed
FROM newest_resent
GROUP BY ALL
