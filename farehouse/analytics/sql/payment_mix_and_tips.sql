SELECT
    periodo, payment_id,
    count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY periodo) AS share,
    count(*) FILTER (tip_amount > 0) AS tipped_trips,
    sum(tip_amount)::DECIMAL(20, 2) AS tips,
    sum(tip_amount)::DOUBLE / sum(fare_amount)::DOUBLE AS tip_rate
FROM priced
GROUP BY periodo, payment_id
