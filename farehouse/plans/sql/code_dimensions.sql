WITH lists(tabla, labels) AS (
    VALUES
        ('dim_vendor', ['Desconocido', 'Creative Mobile Technologies', 'VeriFone Inc']),
        ('dim_payment_type', [
            'No especificado', 'Tarjeta de crédito', 'Efectivo', 'Sin cargo', 'Disputa',
            'Desconocido', 'Viaje cancelado'
        ]),
        ('dim_ratecode', [
            'No especificado', 'Tarifa estándar NYC', 'JFK', 'Newark', 'Nassau o Westchester',
            'Tarifa negociada', 'Viaje grupal'
        ])
),
members AS (
    SELECT tabla, unnest(range(len(labels)))::INT AS code, unnest(labels) AS label FROM lists
),
used AS (
    SELECT 'dim_vendor' AS tabla, try_cast(vendor_id AS INT) AS code, 1 AS trip FROM judged
    UNION ALL
    SELECT 'dim_payment_type', try_cast(payment_id AS INT), 1 FROM judged
    UNION ALL
    SELECT 'dim_ratecode', try_cast(rate AS INT), 1 FROM judged
)
SELECT tabla, code, label, count(trip) AS trips
FROM members FULL JOIN used USING (tabla, code)
WHERE code IS NOT NULL
GROUP BY ALL
