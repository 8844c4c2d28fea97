WITH medians AS (
    SELECT
        pulocationid AS origin,
        dolocationid AS destination,
        grouping(pulocationid, dolocationid) AS unused,
        list_sort(list(trip_distance))[count(*) // 2 + 1] AS median
    FROM raw
    WHERE trip_distance BETWEEN 0.1 AND 200
    GROUP BY ROLLUP (pulocationid, dolocationid)
)
SELECT
    tpep_pickup_datetime, pulocationid, dolocationid,
    coalesce(route.median, pickup.median, everyone.median) AS filled_distance,
    CASE
        WHEN route.median IS NOT NULL THEN 'route'
        WHEN pickup.median IS NOT NULL THEN 'pickup'
        WHEN everyone.median IS NOT NULL THEN 'all'
    END AS basis
FROM raw
LEFT JOIN medians AS route
    ON route.unused = 0 AND route.origin = pulocationid AND route.destination = dolocationid
LEFT JOIN medians AS pickup ON pickup.unused = 1 AND pickup.origin = pulocationid
LEFT JOIN medians AS everyone ON everyone.unused = 3
WHERE coalesce(trip_distance, 0) <= 0
