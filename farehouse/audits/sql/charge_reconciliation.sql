SELECT
    periodo, vendor_id,
    count(*) AS trips,
    count(*) FILTER (gap > 0) AS overbilled,
    count(*) FILTER (gap < 0) AS underbilled,
    sum(gap)::DECIMAL(20, 2) AS net_gap,
    sum(abs(gap))::DECIMAL(20, 2) AS absolute_gap
FROM (
    SELECT
        periodo, vendor_id,
        total_amount - fare_amount - extra - mta_tax - tip_amount - tolls_amount
            - improvement_surcharge - congestion_surcharge - airport_fee AS gap
    FROM priced
)
GROUP BY ALL
