WITH changes AS (
    SELECT pickup_datetime AS moment, 1 AS step FROM valid
    UNION ALL SELECT dropoff_datetime, -1 FROM valid
    UNION ALL SELECT date_trunc('day', dropoff_datetime), 0 FROM valid
),
levels AS (
    SELECT moment, sum(sum(step)) OVER (ORDER BY moment)::BIGINT AS under_way
    FROM changes
    GROUP BY moment
)
SELECT moment::DATE AS fecha, under_way AS peak_trips, moment AS peak_at
FROM levels
WHERE under_way > 0
QUALIFY row_number() OVER (PARTITION BY fecha ORDER BY under_way DESC, moment) = 1
