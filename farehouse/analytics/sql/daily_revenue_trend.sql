SELECT
    *,
    avg(revenue) OVER (ORDER BY fecha ROWS 6 PRECEDING)::DOUBLE AS revenue_mean_7d,
    sum(revenue) OVER (PARTITION BY year(fecha) ORDER BY fecha)::DECIMAL(20, 2) AS revenue_ytd
FROM (
    SELECT fecha, count(billed) AS trips, coalesce(sum(billed), 0)::DECIMAL(20, 2) AS revenue
    FROM (SELECT DATE '2023-01-01' + range::INT AS fecha FROM range(731))
    LEFT JOIN valid USING (fecha)
    GROUP BY ALL
)
