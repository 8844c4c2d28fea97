SELECT
    tpep_pickup_datetime,
    date_trunc('month', fecha)::DATE AS month_start,
    (month_start + INTERVAL 1 MONTH)::DATE AS month_end
FROM judged
