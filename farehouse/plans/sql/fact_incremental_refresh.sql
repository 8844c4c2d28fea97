WITH moved AS (
    SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS periodo
    FROM (FROM raw SEMI JOIN resent USING (_anio, _mes) UNION ALL BY NAME FROM newest_resent)
),
rebuilt AS (
    SELECT periodo, count(*) AS trips, sum(total_amount::VARCHAR::DECIMAL(8, 2)) AS billed
    FROM rebuilt_fact
    GROUP BY ALL
)
SELECT
    periodo,
    (SELECT count(*) FROM fact WHERE periodo = months.periodo) AS trips_before,
    coalesce(trips, 0) AS trips_after,
    coalesce(billed, 0)::DECIMAL(20, 2) AS revenue,
    EXISTS (FROM moved WHERE periodo = months.periodo) AS reloaded
FROM months LEFT JOIN rebuilt USING (periodo)
