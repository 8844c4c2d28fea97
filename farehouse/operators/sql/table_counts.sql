SELECT 'fact_viajes' AS tabla, count(*) AS filas FROM fact
UNION ALL VALUES ('dim_vendor', 3), ('dim_payment_type', 7), ('dim_ratecode', 7)
UNION ALL SELECT 'dim_location', count(*) FROM seen_locations
UNION ALL SELECT 'dim_fecha', count(*) FROM calendar
