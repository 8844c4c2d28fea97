WITH RECURSIVE locations AS (
    SELECT
        location_id,
        (
            SELECT dropoff_location_id FROM routes
            WHERE pickup_location_id = location_id AND dropoff_location_id != location_id
            ORDER BY trips DESC, dropoff_location_id
            LIMIT 1
        ) AS main_destination_id,
        (SELECT coalesce(sum(trips), 0) FROM routes WHERE pickup_location_id = location_id) AS trips
    FROM (
        SELECT DISTINCT unnest([pickup_location_id, dropoff_location_id]) AS location_id FROM routes
    )
),
links(here, there) AS (
    SELECT location_id, main_destination_id FROM locations
    UNION
    SELECT main_destination_id, location_id FROM locations
),
reached(location_id, here) AS (
    SELECT location_id, location_id FROM locations
    UNION
    SELECT location_id, there FROM reached JOIN links USING (here)
)
SELECT
    location_id, main_destination_id, catchment_id,
    count(*) OVER (PARTITION BY catchment_id) AS catchment_size,
    sum(trips) OVER (PARTITION BY catchment_id)::BIGINT AS catchment_trips
FROM locations
JOIN (SELECT location_id, min(here) AS catchment_id FROM reached GROUP BY ALL) USING (location_id)
