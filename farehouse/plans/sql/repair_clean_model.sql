SELECT 'fact_viajes' AS tabla, 0 AS filas
UNION ALL VALUES ('dim_vendor', 3), ('dim_payment_type', 7), ('dim_ratecode', 7)
UNION ALL
SELECT 'dim_location', count(*)
FROM (SELECT location_id FROM stored_locations UNION FROM seen_locations)
UNION ALL
SELECT 'dim_fecha', count(*) FROM stored_dates FULL JOIN calendar USING (fecha)
