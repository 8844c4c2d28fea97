SELECT
    pickup_location_id, dropoff_location_id,
    trips AS trips_estimate,
    sum(trips) OVER ()::BIGINT AS all_trips
FROM routes
QUALIFY 500 * trips >= all_trips
