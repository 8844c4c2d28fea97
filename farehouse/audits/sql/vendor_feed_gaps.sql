SELECT
    *,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000 AS gap_hours,
    greatest(gap_end::DATE - gap_start::DATE - 1, 0)::INT AS missing_days
FROM (
    SELECT
        vendor_id,
        lag(pickup_datetime) OVER (PARTITION BY vendor_id ORDER BY pickup_datetime) AS gap_start,
        pickup_datetime AS gap_end
    FROM judged
    WHERE year(fecha) IN (2023, 2024)
)
WHERE gap_end > gap_start + INTERVAL 6 HOUR
