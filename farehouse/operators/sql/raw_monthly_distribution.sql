SELECT year(fecha)::INT AS anio, month(fecha)::INT AS mes, count(*) AS viajes
FROM judged
GROUP BY ALL
