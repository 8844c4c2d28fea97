SELECT
    tpep_pickup_datetime, try_cast(COLUMNS('^(fare|tip|total)_amount$')::VARCHAR AS DECIMAL(38, 2))
FROM raw
