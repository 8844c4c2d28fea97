WITH keyed AS (
    SELECT
        struct_pack(vendor_id, pickup_location_id, dropoff_location_id, trip_distance, total_amount)
            AS trip,
        pickup_datetime AS moment,
        moment > lag(moment) OVER (PARTITION BY trip ORDER BY moment) + INTERVAL 60 SECOND AS breaks
    FROM valid
),
clusters AS (
    SELECT trip, min(moment) AS first_pickup, max(moment) AS last_pickup, count(*) AS records
    FROM (
        SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY trip ORDER BY moment) AS chain
        FROM keyed
    )
    GROUP BY trip, chain
)
SELECT trip.*, first_pickup, last_pickup, records FROM clusters WHERE first_pickup < last_pickup
