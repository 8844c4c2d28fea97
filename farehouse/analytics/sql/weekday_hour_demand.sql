WITH timed AS (SELECT *, dayofweek(fecha)::INT AS dia_semana FROM valid),
served AS (SELECT dia_semana, count(DISTINCT fecha) AS dates FROM timed GROUP BY ALL)
SELECT
    pickup_location_id, dia_semana,
    hour(pickup_datetime)::INT AS pickup_hour,
    count(*) AS trips,
    count(*) / max(dates) AS trips_per_day,
    60 * sum(trip_distance) / sum(minutes) AS mean_mph
FROM timed JOIN served USING (dia_semana)
GROUP BY ALL
