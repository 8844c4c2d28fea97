WITH latest AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY anio, mes) AS runs,
        count(*) FILTER (estado != 'OK') OVER (PARTITION BY anio, mes) AS failed_runs
    FROM load_log
    QUALIFY row_number() OVER (PARTITION BY anio, mes ORDER BY ejecutado_en DESC, id DESC) = 1
),
held AS (SELECT _anio AS anio, _mes AS mes, count(*) AS size FROM raw GROUP BY ALL)
SELECT
    anio, mes,
    filas AS logged_rows,
    coalesce(size, 0) AS stored_rows,
    coalesce(runs, 0) AS attempts,
    coalesce(failed_runs, 0) AS failures,
    CASE
        WHEN runs IS NULL THEN 'unlogged'
        WHEN estado != 'OK' THEN 'failed'
        WHEN filas != stored_rows THEN 'mismatch'
        ELSE 'match'
    END AS verdict
FROM latest FULL JOIN held USING (anio, mes)
