WITH loadable AS (SELECT * FROM valid SEMI JOIN calendar USING (fecha)),
broken AS (
    SELECT periodo, name, count(*) AS trips
    FROM (
        SELECT periodo, amount_overflows AS amount_range, code_overflows AS code_range FROM loadable
    ) UNPIVOT (is_broken FOR name IN (amount_range, code_range))
    WHERE is_broken
    GROUP BY ALL
),
counted AS (
    SELECT
        periodo,
        (
            SELECT string_agg(name || ' broken by ' || trips || ' of its trips', '; ' ORDER BY name)
            FROM broken WHERE periodo = months.periodo
        ) AS detalle,
        (SELECT count(*) FROM judged WHERE periodo = months.periodo) AS offered,
        (SELECT count(*) FROM loadable WHERE periodo = months.periodo) AS kept
    FROM months
)
SELECT
    periodo,
    if(detalle IS NULL, offered, 0) AS filas_raw,
    if(detalle IS NULL, kept, 0) AS filas_clean,
    floor(1000 * filas_clean / greatest(filas_raw, 1) + 0.5) / 10 AS pct_retenido,
    CASE WHEN detalle IS NOT NULL THEN 'ERROR' WHEN offered = 0 THEN 'SIN DATOS' ELSE 'OK' END
        AS estado,
    detalle
FROM counted
