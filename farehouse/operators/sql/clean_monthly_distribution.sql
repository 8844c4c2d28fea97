SELECT year(fecha)::INT AS anio, month(fecha)::INT AS mes, count(*) AS viajes_clean
FROM fact
GROUP BY ALL
