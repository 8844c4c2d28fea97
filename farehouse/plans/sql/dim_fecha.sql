SELECT
    fecha_id, fecha,
    year(fecha)::INT AS anio,
    month(fecha)::INT AS mes,
    day(fecha)::INT AS dia,
    dayofweek(fecha)::INT AS dia_semana,
    isodow(fecha) > 5 AS es_finde
FROM calendar
