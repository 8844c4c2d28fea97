SELECT
    coalesce(borough, 'Desconocido') AS borough,
    time_bucket(INTERVAL 15 MINUTE, pickup_datetime) - to_minutes(earlier) AS window_start,
    count(*) AS trips,
    sum(billed)::DECIMAL(20, 2) AS revenue
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM valid)
LEFT JOIN zone_lookup ON locationid = pickup_location_id
GROUP BY ALL
