SELECT
    location_id,
    date_trunc('hour', moment) AS hour_start,
    count(*) FILTER (step = -1) AS departures,
    count(*) FILTER (step = 1) AS arrivals,
    sum(step)::BIGINT AS net_inflow
FROM (
    SELECT pickup_location_id AS location_id, pickup_datetime AS moment, -1 AS step FROM valid
    UNION ALL
    SELECT dropoff_location_id, dropoff_datetime, 1 FROM valid
)
GROUP BY ALL
