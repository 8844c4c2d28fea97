SELECT
    _anio AS anio,
    _mes AS mes,
    column_name,
    CASE
        WHEN column_name LIKE 'tpep%' THEN 'timestamp_ntz'
        WHEN column_name = 'store_and_fwd_flag' THEN 'string'
        WHEN column_name IN ('vendorid', 'pulocationid', 'dolocationid', 'payment_type')
            THEN 'bigint'
        ELSE 'double'
    END AS column_type,
    row_count,
    row_count - present AS missing,
    present
FROM (
    SELECT _anio, _mes, count(*) AS row_count, count(COLUMNS(* EXCLUDE (_anio, _mes)))
    FROM raw
    GROUP BY _anio, _mes
) UNPIVOT (present FOR column_name IN (COLUMNS(* EXCLUDE (_anio, _mes, row_count))))
