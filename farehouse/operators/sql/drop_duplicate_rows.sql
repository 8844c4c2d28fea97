SELECT
    * EXCLUDE (_anio, _mes),
    min([_anio, _mes])[1] AS _anio,
    min([_anio, _mes])[2] AS _mes,
    count(*) AS copies
FROM raw
GROUP BY ALL
