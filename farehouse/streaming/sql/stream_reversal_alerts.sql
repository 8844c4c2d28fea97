SELECT DISTINCT
    vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
    charge.total_amount AS charged,
    -refund.total_amount AS refunded,
    charged = refunded AS is_full
FROM judged AS charge
JOIN judged AS refund
    USING (vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id)
WHERE isfinite(charged) AND refunded > 0 AND refunded <= charged
