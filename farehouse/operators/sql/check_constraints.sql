SELECT periodo, constraint_name, count(*) FILTER (is_broken) AS violations
FROM (
    SELECT
        periodo,
        fecha NOT IN (SELECT fecha FROM stored_dates) AS fk_fecha,
        pulocationid NOT IN (SELECT location_id FROM stored_locations) AS fk_pickup,
        dolocationid NOT IN (SELECT location_id FROM stored_locations) AS fk_dropoff,
        vendor_id NOT BETWEEN 0 AND 2 AS fk_vendor,
        payment_id NOT BETWEEN 0 AND 6 AS fk_payment,
        rate NOT BETWEEN 0 AND 6 AS fk_ratecode,
        amount_overflows AS amount_range
    FROM valid
) UNPIVOT (is_broken FOR constraint_name IN (COLUMNS(* EXCLUDE (periodo))))
GROUP BY ALL
