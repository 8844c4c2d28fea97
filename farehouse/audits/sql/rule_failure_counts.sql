SELECT
    _anio AS anio,
    _mes AS mes,
    rule_name,
    count(*) AS row_count,
    count(*) FILTER (list_contains(string_split(reasons, ','), rule_name)) AS failed,
    count(*) FILTER (reasons = rule_name) AS failed_alone
FROM (
    SELECT _anio, _mes, reasons, unnest([
        'period', 'order', 'duration', 'distance', 'fare', 'total', 'passengers',
        'pickup_location', 'dropoff_location'
    ]) AS rule_name
    FROM judged
)
GROUP BY ALL
