SELECT
    count(*) AS total,
    sum((tpep_pickup_datetime IS NULL)::INT)::BIGINT AS nulos_pickup,
    sum((tpep_dropoff_datetime IS NULL)::INT)::BIGINT AS nulos_dropoff,
    sum((trip_distance IS NULL)::INT)::BIGINT AS nulos_dist,
    sum((total_amount IS NULL)::INT)::BIGINT AS nulos_total
FROM raw
