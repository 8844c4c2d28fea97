SELECT try_cast(COLUMNS(*)::VARCHAR AS DECIMAL(8, 2))
FROM (
    SELECT
        trip_distance, fare_amount,
        coalesce(COLUMNS('^(extra|mta_tax|tip_amount|tolls_amount|.*_surcharge|airport_fee)$'), 0),
        total_amount,
        minutes AS duracion_minutos
    FROM judged
)
