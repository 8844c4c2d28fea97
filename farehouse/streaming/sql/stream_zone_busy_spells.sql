WITH pickups AS (
    SELECT
        pickup_location_id AS location_id,
        pickup_datetime AS moment,
        moment > lag(moment) OVER (PARTITION BY location_id ORDER BY moment) + INTERVAL 10 MINUTE
            AS breaks
    FROM valid
)
SELECT location_id, min(moment) AS first_pickup, max(moment) AS last_pickup, count(*) AS trips
FROM (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY location_id ORDER BY moment) AS spell
    FROM pickups
)
GROUP BY location_id, spell
