SELECT
    pickup_datetime,
    isodow(fecha) > 5 AS es_finde,
    ['Desconocido', 'Creative Mobile Technologies', 'VeriFone Inc'][vendor_id + 1] AS vendor_nombre,
    [
        'No especificado', 'Tarjeta de crédito', 'Efectivo', 'Sin cargo', 'Disputa', 'Desconocido',
        'Viaje cancelado'
    ][payment_id + 1] AS payment_nombre,
    [
        'No especificado', 'Tarifa estándar NYC', 'JFK', 'Newark', 'Nassau o Westchester',
        'Tarifa negociada', 'Viaje grupal'
    ][rate::INT + 1] AS ratecode_descripcion,
    total_amount
FROM fact
WHERE vendor_id BETWEEN 0 AND 2 AND payment_id BETWEEN 0 AND 6 AND rate BETWEEN 0 AND 6
