SELECT
    row_number() OVER (
        ORDER BY tpep_pickup_datetime, tpep_dropoff_datetime, vendorid, pulocationid, dolocationid
    ) AS row_id,
    tpep_pickup_datetime, tpep_dropoff_datetime, vendorid, pulocationid, dolocationid
FROM raw
