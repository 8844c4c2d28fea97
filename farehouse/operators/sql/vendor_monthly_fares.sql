SELECT
    year(fecha)::INT AS anio,
    month(fecha)::INT AS mes,
    ['Desconocido', 'Creative Mobile Technologies', 'VeriFone Inc'][vendor_id + 1] AS vendor_nombre,
    count(*) AS viajes,
    (((sum(total_amount) * 200)::BIGINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(8, 2)
        AS tarifa_prom
FROM fact
WHERE vendor_id BETWEEN 0 AND 2
GROUP BY ALL
ORDER BY anio, mes, vendor_nombre
LIMIT 12
