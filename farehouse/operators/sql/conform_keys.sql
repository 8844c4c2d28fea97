SELECT
    try_cast(vendor_id AS INT) AS vendor_id,
    pickup_location_id, dropoff_location_id,
    try_cast(payment_id AS INT) AS payment_id,
    try_cast(rate AS INT) AS ratecode_id,
    try_cast(round_even(passenger_count, 0) AS INT) AS passenger_count
FROM judged
