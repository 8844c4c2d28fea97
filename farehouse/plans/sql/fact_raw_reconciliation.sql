WITH sides AS (
    SELECT *, true AS is_stored FROM valid SEMI JOIN fact USING (fecha)
    UNION ALL BY NAME
    SELECT *, false AS is_stored FROM rebuilt_fact
),
conformed AS (
    SELECT
        is_stored, periodo, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
        coalesce(COLUMNS('^(vendorid|payment_type)$'), 0),
        round_even(coalesce(COLUMNS('^(ratecodeid|passenger_count)$'), 0), 0)::INT,
        coalesce(COLUMNS('(distance|amount|surcharge|extra|tax|fee)$'), 0)::VARCHAR::DECIMAL(8, 2)
    FROM sides
),
copies AS (
    SELECT
        * EXCLUDE (is_stored),
        count(*) FILTER (is_stored) AS stored,
        count(*) FILTER (NOT is_stored) AS rebuilt
    FROM conformed
    GROUP BY ALL
)
SELECT
    periodo,
    coalesce(sum(least(stored, rebuilt)), 0)::BIGINT AS matched,
    sum(greatest(rebuilt - stored, 0))::BIGINT AS missing,
    sum(greatest(stored - rebuilt, 0))::BIGINT AS surplus
FROM months LEFT JOIN copies USING (periodo)
GROUP BY ALL
