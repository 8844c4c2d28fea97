SELECT
    location_id,
    coalesce(listed.borough, stored.borough) AS borough,
    coalesce(listed.zone, stored.zone) AS zone,
    CASE
        WHEN stored.location_id IS NULL THEN 'inserted'
        WHEN coalesce(listed.borough, stored.borough) IS DISTINCT FROM stored.borough THEN 'updated'
        WHEN coalesce(listed.zone, stored.zone) IS DISTINCT FROM stored.zone THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM stored_locations AS stored
FULL JOIN seen_locations USING (location_id)
LEFT JOIN zone_lookup AS listed ON locationid = location_id
