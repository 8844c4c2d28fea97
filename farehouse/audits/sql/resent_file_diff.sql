WITH loaded AS (FROM raw SEMI JOIN resent USING (_anio, _mes)),
sent AS (SELECT * EXCLUDE (delivered_at) FROM newest_resent),
gone AS (SELECT COLUMNS('^_|vendorid|^tpep_|locationid') FROM (FROM loaded EXCEPT ALL FROM sent)),
come AS (SELECT COLUMNS('^_|vendorid|^tpep_|locationid') FROM (FROM sent EXCEPT ALL FROM loaded)),
verdicts AS (
    SELECT _anio, _mes, 'unchanged' AS verdict FROM (FROM loaded INTERSECT ALL FROM sent)
    UNION ALL SELECT _anio, _mes, 'changed' FROM (FROM gone INTERSECT ALL FROM come)
    UNION ALL SELECT _anio, _mes, 'removed' FROM (FROM gone EXCEPT ALL FROM come)
    UNION ALL SELECT _anio, _mes, 'added' FROM (FROM come EXCEPT ALL FROM gone)
)
SELECT
    _anio AS anio,
    _mes AS mes,
    count(*) FILTER (verdict = 'unchanged') AS unchanged,
    count(*) FILTER (verdict = 'changed') AS changed,
    count(*) FILTER (verdict = 'removed') AS removed,
    count(*) FILTER (verdict = 'added') AS added
FROM verdicts
GROUP BY ALL
