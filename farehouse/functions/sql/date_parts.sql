SELECT
    tpep_pickup_datetime, year(fecha)::INT AS anio, month(fecha)::INT AS mes, day(fecha)::INT AS dia
FROM judged
