SELECT *, trips / sum(trips) OVER (PARTITION BY anio, mes) AS share
FROM (
    SELECT
        _anio AS anio,
        _mes AS mes,
        12 * (_anio - year(fecha)) + _mes - month(fecha) AS months_late,
        count(*) AS trips
    FROM judged
    GROUP BY ALL
)
