SELECT
    fecha_id, fecha,
    year(fecha)::INT AS anio,
    month(fecha)::INT AS mes,
    day(fecha)::INT AS dia,
    dayofweek(fecha)::INT AS dia_semana,
    isodow(fecha) > 5 AS es_finde,
    is_new
FROM (
    SELECT fecha_id, fecha, false AS is_new FROM stored_dates
    UNION ALL
    SELECT
        (SELECT coalesce(max(fecha_id), 0) FROM stored_dates) + row_number() OVER (ORDER BY fecha),
        fecha,
        true
    FROM calendar ANTI JOIN stored_dates USING (fecha)
)
