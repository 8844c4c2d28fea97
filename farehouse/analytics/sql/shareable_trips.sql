WITH neighbours AS (
    SELECT
        pickup_location_id, dropoff_location_id, passenger_count AS party,
        list(passenger_count) OVER (
            PARTITION BY pickup_location_id, dropoff_location_id ORDER BY pickup_datetime
            RANGE BETWEEN INTERVAL 300 SECOND PRECEDING AND INTERVAL 300 SECOND FOLLOWING
            EXCLUDE CURRENT ROW
        ) AS nearby
    FROM valid
),
counted AS (
    SELECT *, coalesce(len([size FOR size IN nearby IF size + party <= 4]), 0) AS partners
    FROM neighbours
)
SELECT
    pickup_location_id, dropoff_location_id,
    count(*) AS trips,
    (sum(partners) // 2)::BIGINT AS pairs,
    count(*) FILTER (partners > 0) AS shareable
FROM counted
GROUP BY ALL
