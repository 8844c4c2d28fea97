SELECT tpep_pickup_datetime, fecha_id, periodo
FROM judged JOIN stored_dates USING (fecha)
WHERE year(fecha) IN (2023, 2024)
