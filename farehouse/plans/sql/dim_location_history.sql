WITH editions AS (
    SELECT edition_date, row_number() OVER by_date AS edition, lead(edition_date) OVER by_date AS next
    FROM (SELECT DISTINCT edition_date FROM zone_editions)
    WINDOW by_date AS (ORDER BY edition_date)
),
entries AS (
    FROM zone_editions JOIN editions USING (edition_date)
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY edition_date, locationid)
),
runs AS (
    SELECT
        *, edition - row_number() OVER (PARTITION BY locationid, borough, zone ORDER BY edition) AS run
    FROM entries
),
versions AS (
    SELECT
        locationid AS location_id,
        (row_number() OVER (PARTITION BY locationid ORDER BY min(edition)))::INT AS version,
        borough, zone, min(edition_date) AS valid_from, last(next ORDER BY edition) AS valid_to
    FROM runs
    GROUP BY locationid, borough, zone, run
),
ends AS (
    SELECT pickup_location_id AS place, pickup_datetime::DATE AS day, true AS is_pickup FROM valid
    UNION ALL
    SELECT dropoff_location_id, dropoff_datetime::DATE, false FROM valid
),
counted AS (
    SELECT
        place AS location_id, coalesce(version, 0) AS version,
        count(*) FILTER (is_pickup) AS pickups, count(*) FILTER (NOT is_pickup) AS dropoffs
    FROM ends LEFT JOIN versions
        ON place = location_id AND day >= valid_from AND (day < valid_to OR valid_to IS NULL)
    GROUP BY 1, 2
)
SELECT
    location_id, version, borough, zone, valid_from, valid_to,
    coalesce(pickups, 0) AS pickups, coalesce(dropoffs, 0) AS dropoffs
FROM versions FULL JOIN counted USING (location_id, version)
