SELECT
    tpep_pickup_datetime,
    try_cast(round_even(passenger_count, 0) AS INT) AS passenger_count,
    try_cast(round_even(ratecodeid, 0) AS INT) AS ratecodeid
FROM raw
