SELECT *, if(orphans = 0, 'OK', format('ALERTA — {:,} huérfanos', orphans)) AS estado
FROM (
    SELECT 'Viajes sin fecha' AS check_name, count(*) AS orphans FROM fact WHERE fecha_id IS NULL
    UNION ALL
    SELECT 'Viajes sin vendor', count(*) FROM fact WHERE vendor_id NOT BETWEEN 0 AND 2
    UNION ALL
    SELECT 'Viajes sin payment', count(*) FROM fact WHERE payment_id NOT BETWEEN 0 AND 6
)
