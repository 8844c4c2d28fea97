SELECT column_name, missing
FROM (SELECT count(*) - count(COLUMNS(*)) FROM raw)
UNPIVOT (missing FOR column_name IN (COLUMNS(*)))
