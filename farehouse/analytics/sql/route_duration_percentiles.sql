SELECT
    pickup_location_id, dropoff_location_id,
    isodow(fecha) > 5 AS es_finde,
    count(*) AS trips,
    list_sort(list(minutes))[count(*) * 50 // 100 + 1] AS p50_minutes,
    list_sort(list(minutes))[count(*) * 90 // 100 + 1] AS p90_minutes,
    list_sort(list(minutes))[count(*) * 99 // 100 + 1] AS p99_minutes
FROM valid
GROUP BY ALL
