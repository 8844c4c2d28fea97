WITH shape AS (SELECT '^ *(\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?) *$')
SELECT
    tpep_pickup_datetime AS pickup_text,
    try_cast(regexp_extract(pickup_text, (FROM shape), 1) AS TIMESTAMP) AS tpep_pickup_datetime,
    tpep_dropoff_datetime AS dropoff_text,
    try_cast(regexp_extract(dropoff_text, (FROM shape), 1) AS TIMESTAMP) AS tpep_dropoff_datetime
FROM feed_c
