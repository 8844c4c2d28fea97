WITH found AS (
    SELECT
        file_year, file_month,
        replace(lower(regexp_replace(column_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), ' ', '_')
            AS normalized_name,
        arg_min(column_name, ordinal) AS source_name,
        arg_min(column_type, ordinal) AS source_type
    FROM file_columns
    GROUP BY ALL
),
target AS (
    SELECT normalized_name, source_type AS target_type
    FROM found
    QUALIFY rank() OVER (ORDER BY file_year, file_month) = 1
),
expected AS (
    SELECT file_year, file_month, unnest((SELECT list(target) FROM target), recursive := true)
    FROM (SELECT DISTINCT file_year, file_month FROM found)
)
SELECT
    *,
    CASE
        WHEN target_type IS NULL THEN 'dropped'
        WHEN source_type IS NULL THEN 'filled'
        WHEN source_type = target_type THEN 'kept'
        ELSE 'retyped'
    END AS outcome
FROM found FULL JOIN expected USING (file_year, file_month, normalized_name)
