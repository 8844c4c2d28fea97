WITH medians AS (
    SELECT
        pickup_location_id, dropoff_location_id,
        list_sort(list(fare_amount)) AS fares,
        count(*) // 2 + 1 AS middle
    FROM priced
    GROUP BY ALL
    HAVING count(*) >= 10
),
norms AS (
    SELECT
        pickup_location_id, dropoff_location_id,
        fares[middle] AS median_fare,
        list_sort([abs(fare - fares[middle]) FOR fare IN fares])[middle]::DECIMAL(8, 2)
            AS median_deviation
    FROM medians
)
SELECT
    pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
    fare_amount, median_fare, median_deviation
FROM priced JOIN norms USING (pickup_location_id, dropoff_location_id)
WHERE abs(fare_amount - median_fare) > 5 * greatest(median_deviation, 1)
