WITH shape AS (SELECT '^ *(\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?) *$')
SELECT
    file_year, file_month,
    vendorid::BIGINT AS vendorid,
    try_cast(regexp_extract(tpep_pickup_datetime, (FROM shape), 1) AS TIMESTAMP)
        AS tpep_pickup_datetime,
    try_cast(regexp_extract(tpep_dropoff_datetime, (FROM shape), 1) AS TIMESTAMP)
        AS tpep_dropoff_datetime,
    nullif(passenger_count::VARCHAR, 'nan')::DOUBLE AS passenger_count,
    nullif(trip_distance::VARCHAR, 'nan')::DOUBLE AS trip_distance,
    ratecodeid::DOUBLE AS ratecodeid,
    store_and_fwd_flag, pulocationid, dolocationid, payment_type,
    nullif(fare_amount::VARCHAR, 'nan')::DOUBLE AS fare_amount,
    nullif(extra::VARCHAR, 'nan')::DOUBLE AS extra,
    nullif(mta_tax::VARCHAR, 'nan')::DOUBLE AS mta_tax,
    nullif(tip_amount::VARCHAR, 'nan')::DOUBLE AS tip_amount,
    nullif(tolls_amount::VARCHAR, 'nan')::DOUBLE AS tolls_amount,
    nullif(improvement_surcharge::VARCHAR, 'nan')::DOUBLE AS improvement_surcharge,
    nullif(total_amount::VARCHAR, 'nan')::DOUBLE AS total_amount,
    nullif(congestion_surcharge::VARCHAR, 'nan')::DOUBLE AS congestion_surcharge,
    NULL::DOUBLE AS airport_fee
FROM feed_c
