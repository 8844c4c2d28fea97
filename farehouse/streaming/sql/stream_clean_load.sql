SELECT
    year(fecha)::INT AS anio,
    month(fecha)::INT AS mes,
    count(*) FILTER (reasons = '') AS accepted,
    count(*) FILTER (reasons != '') AS rejected,
    sum(if(reasons = '', billed, 0))::DECIMAL(20, 2) AS revenue
FROM judged
GROUP BY ALL
