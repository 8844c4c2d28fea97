WITH ranked AS (
    SELECT
        date_trunc('month', fecha) AS opening, periodo, pickup_location_id, dropoff_location_id,
        row_number() OVER (
            PARTITION BY periodo ORDER BY count(*) DESC, pickup_location_id, dropoff_location_id
        )::INT AS place,
        count(*) AS trips,
        count(*) / sum(count(*)) OVER (PARTITION BY periodo) AS share
    FROM valid
    GROUP BY 1, 2, 3, 4
)
SELECT
    this.periodo, this.place, this.pickup_location_id, this.dropoff_location_id,
    this.trips, this.share, earlier.place AS previous_place
FROM ranked AS this
LEFT JOIN ranked AS earlier
    ON earlier.opening + INTERVAL 1 MONTH = this.opening
    AND earlier.pickup_location_id = this.pickup_location_id
    AND earlier.dropoff_location_id = this.dropoff_location_id
WHERE this.place <= 10
