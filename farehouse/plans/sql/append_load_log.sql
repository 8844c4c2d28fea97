SELECT id, ejecutado_en, anio, mes, filas, estado FROM load_log
UNION ALL
SELECT
    (SELECT coalesce(max(id), 0) FROM load_log) + row_number() OVER (ORDER BY anio, mes),
    TIMESTAMP '2025-03-01',
    anio, mes, filas,
    if(filas > 0, 'OK', 'ERROR: file not found')
FROM file_sizes
