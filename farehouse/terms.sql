-- Terms that the SQL definitions share. A definition needs only the tables of the terms it uses.
-- Doubles become decimals by way of text, so that 1.005 rounds up as it is written. NaN is also
-- found as text, since Parquet statistics leave it out and would rule out a numeric comparison.
WITH raw AS (
    SELECT
        vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
        nullif(COLUMNS('^(passenger_count|trip_distance|ratecodeid)$')::VARCHAR, 'nan')::DOUBLE,
        store_and_fwd_flag, pulocationid, dolocationid, payment_type,
        nullif(COLUMNS('(amount|surcharge|extra|tax|fee)$')::VARCHAR, 'nan')::DOUBLE,
        _anio, _mes
    FROM raw_trips
),
resent AS (
    SELECT
        vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
        nullif(COLUMNS('^(passenger_count|trip_distance|ratecodeid)$')::VARCHAR, 'nan')::DOUBLE,
        store_and_fwd_flag, pulocationid, dolocationid, payment_type,
        nullif(COLUMNS('(amount|surcharge|extra|tax|fee)$')::VARCHAR, 'nan')::DOUBLE,
        _anio, _mes, delivered_at
    FROM resent_trips
),
newest_resent AS (
    SELECT * FROM resent
    QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY _anio, _mes)
),
-- Raw rows with short names and the list of the quality rules that they fail.
judged AS (
    SELECT
        *,
        tpep_pickup_datetime AS pickup_datetime,
        tpep_dropoff_datetime AS dropoff_datetime,
        pulocationid AS pickup_location_id,
        dolocationid AS dropoff_location_id,
        coalesce(vendorid, 0) AS vendor_id,
        coalesce(payment_type, 0) AS payment_id,
        CASE WHEN isinf(ratecodeid) THEN ratecodeid ELSE round_even(coalesce(ratecodeid, 0), 0) END
            AS rate,
        pickup_datetime::DATE AS fecha,
        strftime(pickup_datetime, '%Y-%m') AS periodo,
        epoch_us(dropoff_datetime) - epoch_us(pickup_datetime) AS micros,
        micros / 60000000 AS minutes,
        coalesce(try_cast(total_amount::VARCHAR AS DECIMAL(8, 2)), 0) AS billed,
        concat_ws(
            ',',
            if(year(pickup_datetime) IN (2023, 2024), NULL, 'period'),
            if(micros > 0, NULL, 'order'),
            if(minutes BETWEEN 1 AND 300, NULL, 'duration'),
            if(trip_distance BETWEEN 0.1 AND 200, NULL, 'distance'),
            if(fare_amount BETWEEN 1 AND 1000, NULL, 'fare'),
            if(total_amount > 0, NULL, 'total'),
            if(passenger_count BETWEEN 1 AND 8, NULL, 'passengers'),
            if(pulocationid IS NOT NULL, NULL, 'pickup_location'),
            if(dolocationid IS NOT NULL, NULL, 'dropoff_location')
        ) AS reasons
    FROM raw
),
valid AS (
    SELECT
        *,
        greatest(
            abs(extra), abs(mta_tax), abs(tip_amount), abs(tolls_amount), abs(airport_fee),
            abs(improvement_surcharge), abs(congestion_surcharge), abs(total_amount)
        ) >= 999999.995 AS amount_overflows,
        try_cast(vendor_id AS INT) IS NULL OR try_cast(payment_id AS INT) IS NULL
            OR try_cast(rate AS INT) IS NULL AS code_overflows
    FROM judged
    WHERE reasons = ''
),
-- Valid trips whose amounts are rounded to cents; one that is missing or too large is 0.
priced AS (
    SELECT
        * EXCLUDE (
            fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
            total_amount, congestion_surcharge, airport_fee
        ),
        coalesce(
            try_cast(
                COLUMNS('(amount|surcharge|extra|tax|fee)$')::VARCHAR AS DECIMAL(8, 2)
            ),
            0::DECIMAL(8, 2)
        )
    FROM valid
),
routes AS (
    SELECT pickup_location_id, dropoff_location_id, count(*) AS trips FROM valid GROUP BY ALL
),
calendar AS (
    SELECT (row_number() OVER (ORDER BY fecha))::INT AS fecha_id, fecha
    FROM (
        SELECT DISTINCT fecha FROM judged
        WHERE pickup_datetime BETWEEN TIMESTAMP '2023-01-01' AND TIMESTAMP '2024-12-31'
    )
),
seen_locations AS (
    SELECT pulocationid AS location_id FROM raw WHERE pulocationid IS NOT NULL
    UNION
    SELECT dolocationid FROM raw WHERE dolocationid IS NOT NULL
),
fact AS (
    SELECT
        * REPLACE (trip_distance::VARCHAR::DECIMAL(8, 2) AS trip_distance),
        ((micros + 300000) // 600000 * 0.01)::DECIMAL(8, 2) AS duracion_minutos
    FROM priced JOIN calendar USING (fecha)
    QUALIFY NOT bool_or(amount_overflows OR code_overflows) OVER (PARTITION BY periodo)
),
-- The raw rows once the newest deliveries have replaced their months, and a fact built from those.
redelivered AS (
    FROM raw ANTI JOIN resent USING (_anio, _mes) UNION ALL BY NAME FROM newest_resent
),
rebuilt_fact AS (
    SELECT *, strftime(tpep_pickup_datetime, '%Y-%m') AS periodo
    FROM redelivered
    WHERE epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) BETWEEN 6e7 AND 1.8e10
        AND trip_distance BETWEEN 0.1 AND 200
        AND fare_amount BETWEEN 1 AND 1000
        AND passenger_count BETWEEN 1 AND 8
        AND total_amount > 0
        AND pulocationid IS NOT NULL
        AND dolocationid IS NOT NULL
        AND tpep_pickup_datetime::DATE IN (
            SELECT tpep_pickup_datetime::DATE FROM redelivered
            WHERE tpep_pickup_datetime BETWEEN TIMESTAMP '2023-01-01' AND TIMESTAMP '2024-12-31'
        )
    WINDOW whole_month AS (PARTITION BY periodo)
    QUALIFY max(greatest(
            abs(extra), abs(mta_tax), abs(tip_amount), abs(tolls_amount), abs(airport_fee),
            abs(improvement_surcharge), abs(congestion_surcharge), abs(total_amount)
        )) OVER whole_month < 999999.995
        AND max(greatest(vendorid, payment_type, ratecodeid, 0)) OVER whole_month < 2147483647.5
        AND min(least(vendorid, payment_type, ratecodeid, 0)) OVER whole_month >= -2147483648.5
),
months AS (
    SELECT year(start)::INT AS anio, month(start)::INT AS mes, strftime(start, '%Y-%m') AS periodo
    FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) AS starts(start)
),
-- The rows of all source files, with one set of types and every column of any layout.
feeds AS (
    SELECT
        vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
        nullif(COLUMNS('^(passenger_count|trip_distance|ratecodeid)$')::VARCHAR, 'nan')::DOUBLE,
        store_and_fwd_flag, pulocationid, dolocationid, payment_type,
        nullif(COLUMNS('(amount|surcharge|extra|tax|fee)$')::VARCHAR, 'nan')::DOUBLE,
        file_year AS _anio, file_month AS _mes
    FROM (
        FROM feed_a
        UNION ALL BY NAME
        FROM feed_b
        UNION ALL BY NAME
        SELECT
            * EXCLUDE (tpep_pickup_datetime, tpep_dropoff_datetime),
            try_cast(
                regexp_extract(
                    COLUMNS('^tpep_'),
                    '^ *(\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?) *$',
                    1
                ) AS TIMESTAMP
            )
        FROM feed_c
    )
),
files AS (
    SELECT * FROM feeds WHERE _anio IN (2023, 2024) AND _mes BETWEEN 1 AND 12
),
file_sizes AS (
    SELECT anio, mes, count(_mes) AS filas
    FROM months LEFT JOIN files ON anio = _anio AND mes = _mes
    GROUP BY ALL
),
passenger_fields AS (
    SELECT
        line_id,
        [
            nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS texts,
        [regexp_extract(text, '^ *([+-]?\d+) *$', 1) FOR text IN texts] AS integers,
        [regexp_extract(text, '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1) FOR text IN texts] AS decimals
    FROM passenger_csv
    WHERE regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){12}')
),
passengers AS (
    SELECT
        try_cast(integers[1] AS BIGINT) AS passengerid,
        try_cast(integers[2] AS INT) AS survived,
        try_cast(integers[3] AS INT) AS pclass,
        texts[4] AS name,
        texts[5] AS sex,
        try_cast(decimals[6] AS DOUBLE) AS age,
        try_cast(integers[7] AS INT) AS sibsp,
        try_cast(integers[8] AS INT) AS parch,
        texts[9] AS ticket,
        try_cast(decimals[10] AS DOUBLE) AS fare,
        texts[11] AS cabin,
        texts[12] AS embarked
    FROM passenger_fields
    WHERE passengerid IS NOT NULL
)
