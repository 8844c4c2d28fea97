SELECT
    pickup_datetime,
    pickup_location_id, pickup.borough AS pickup_borough, pickup.zone AS pickup_zone,
    dropoff_location_id, dropoff.borough AS dropoff_borough, dropoff.zone AS dropoff_zone
FROM valid
LEFT JOIN stored_locations AS pickup ON pickup.location_id = pickup_location_id
LEFT JOIN stored_locations AS dropoff ON dropoff.location_id = dropoff_location_id
