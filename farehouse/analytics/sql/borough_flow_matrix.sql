SELECT *, trips / sum(trips) OVER (PARTITION BY pickup_borough) AS origin_share
FROM (
    SELECT
        coalesce(pickup.borough, 'Desconocido') AS pickup_borough,
        coalesce(dropoff.borough, 'Desconocido') AS dropoff_borough,
        count(*) AS trips,
        sum(billed)::DECIMAL(20, 2) AS revenue,
        avg(minutes) AS mean_minutes
    FROM valid
    LEFT JOIN zone_lookup AS pickup ON pickup.locationid = pickup_location_id
    LEFT JOIN zone_lookup AS dropoff ON dropoff.locationid = dropoff_location_id
    GROUP BY ALL
)
