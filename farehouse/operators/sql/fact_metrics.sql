SELECT
    min(pickup_datetime) AS fecha_min,
    max(pickup_datetime) AS fecha_max,
    count(*) AS total_viajes,
    (((sum(total_amount) * 200)::BIGINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(8, 2)
        AS tarifa_promedio,
    (((sum(duracion_minutos) * 100)::BIGINT + 5 * count(*)) // (10 * count(*)) * 0.1)::DECIMAL(8, 1)
        AS duracion_prom_min,
    (((sum(trip_distance) * 200)::BIGINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(8, 2)
        AS distancia_prom,
    round(sum(total_amount))::DECIMAL(20, 0) AS ingreso_total
FROM fact
