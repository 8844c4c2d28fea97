SELECT
    location_id, dropoff_hour,
    count(*) AS arrivals,
    count(*) FILTER (wait <= 60) AS followed,
    avg(wait) FILTER (wait <= 60) AS mean_wait_minutes
FROM (
    SELECT
        arrival.dropoff_location_id AS location_id,
        hour(arrival.dropoff_datetime)::INT AS dropoff_hour,
        (epoch_us(fare.pickup_datetime) - epoch_us(arrival.dropoff_datetime)) / 60000000 AS wait
    FROM valid AS arrival
    ASOF LEFT JOIN valid AS fare
        ON arrival.dropoff_location_id = fare.pickup_location_id
        AND arrival.dropoff_datetime < fare.pickup_datetime
)
GROUP BY ALL
