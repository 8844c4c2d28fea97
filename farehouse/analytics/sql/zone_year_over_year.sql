SELECT *, (trips_2024 - trips_2023) / nullif(trips_2023, 0) AS trip_growth
FROM (
    SELECT
        pickup_location_id,
        month(fecha)::INT AS mes,
        count(*) FILTER (year(fecha) = 2023) AS trips_2023,
        count(*) FILTER (year(fecha) = 2024) AS trips_2024,
        sum(if(year(fecha) = 2023, billed, 0))::DECIMAL(20, 2) AS revenue_2023,
        sum(if(year(fecha) = 2024, billed, 0))::DECIMAL(20, 2) AS revenue_2024
    FROM valid
    GROUP BY ALL
)
