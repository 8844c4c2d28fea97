WITH medians AS (
    SELECT name, list_sort(list(value))[count(*) // 2 + 1] AS median
    FROM raw UNPIVOT (
        value FOR name IN (passenger_count, trip_distance, fare_amount, tip_amount, total_amount)
    )
    GROUP BY name
)
SELECT
    tpep_pickup_datetime, pulocationid,
    coalesce(passenger_count, (SELECT median FROM medians WHERE name = 'passenger_count'))
        AS passenger_count,
    coalesce(trip_distance, (SELECT median FROM medians WHERE name = 'trip_distance'))
        AS trip_distance,
    coalesce(fare_amount, (SELECT median FROM medians WHERE name = 'fare_amount')) AS fare_amount,
    coalesce(tip_amount, (SELECT median FROM medians WHERE name = 'tip_amount')) AS tip_amount,
    coalesce(total_amount, (SELECT median FROM medians WHERE name = 'total_amount')) AS total_amount
FROM raw
