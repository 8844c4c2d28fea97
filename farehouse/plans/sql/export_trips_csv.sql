SELECT
    pickup_datetime, dropoff_datetime,
    pickup_location_id, pickup.borough AS pickup_borough, pickup.zone AS pickup_zone,
    dropoff_location_id, dropoff.borough AS dropoff_borough, dropoff.zone AS dropoff_zone,
    trip_distance, total_amount
FROM valid
LEFT JOIN zone_lookup AS pickup ON pickup.locationid = pickup_location_id
LEFT JOIN zone_lookup AS dropoff ON dropoff.locationid = dropoff_location_id
