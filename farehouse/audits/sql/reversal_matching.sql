SELECT *, least(refunds, charges) AS matched
FROM (
    SELECT
        vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
        abs(total_amount) AS amount,
        count(*) FILTER (total_amount < 0) AS refunds,
        count(*) FILTER (total_amount > 0) AS charges
    FROM judged
    WHERE isfinite(total_amount) AND COLUMNS('^(pickup|dropoff)_') IS NOT NULL
    GROUP BY ALL
)
WHERE refunds > 0
