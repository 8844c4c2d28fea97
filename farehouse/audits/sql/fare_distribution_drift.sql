WITH binned AS (SELECT periodo, least(floor(fare_amount / 5), 20) AS bin FROM valid),
cells AS (
    SELECT
        *,
        (SELECT count(*) FROM binned WHERE bin = grid.bin AND periodo = grid.periodo) AS own,
        (SELECT count(*) FROM binned WHERE bin = grid.bin AND periodo LIKE '2023%') AS baseline
    FROM (SELECT periodo, unnest(range(21)) AS bin FROM valid GROUP BY periodo) AS grid
),
shares AS (
    SELECT
        periodo, own,
        (own + 1) / sum(own + 1) OVER (PARTITION BY periodo) AS p,
        (baseline + 1) / sum(baseline + 1) OVER (PARTITION BY periodo) AS q
    FROM cells
)
SELECT periodo, sum(own)::BIGINT AS trips, sum((p - q) * ln(p / q)) AS stability_index
FROM shares
GROUP BY ALL
