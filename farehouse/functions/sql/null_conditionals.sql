SELECT tpep_pickup_datetime, total_amount, coalesce(airport_fee, 0) AS airport_fee FROM raw
