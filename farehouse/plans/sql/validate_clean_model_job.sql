SELECT 'fact_viajes' AS check_name, count(*) AS filas FROM fact
UNION ALL VALUES ('dim_vendor', 3), ('dim_payment_type', 7), ('dim_ratecode', 7)
UNION ALL
SELECT 'dim_location', count(*)
FROM (SELECT location_id FROM stored_locations UNION FROM seen_locations)
UNION ALL
SELECT 'dim_fecha', count(*) FROM calendar
UNION ALL
SELECT 'Viajes sin fecha', count(*) FROM fact WHERE fecha_id IS NULL
UNION ALL
SELECT 'Viajes sin vendor', count(*) FROM fact WHERE vendor_id NOT BETWEEN 0 AND 2
UNION ALL
SELECT 'Viajes sin payment', count(*) FROM fact WHERE payment_id NOT BETWEEN 0 AND 6
