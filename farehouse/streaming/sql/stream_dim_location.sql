WITH ends AS (
    SELECT pulocationid AS location_id, 'pickup' AS kind, tpep_pickup_datetime AS seen FROM raw
    UNION ALL
    SELECT dolocationid, 'dropoff', tpep_dropoff_datetime FROM raw
)
SELECT
    location_id, borough, zone,
    count(*) FILTER (kind = 'pickup') AS pickups,
    count(*) FILTER (kind = 'dropoff') AS dropoffs,
    min(seen) AS first_seen,
    max(seen) AS last_seen
FROM stored_locations FULL JOIN ends USING (location_id)
WHERE location_id IS NOT NULL
GROUP BY ALL
