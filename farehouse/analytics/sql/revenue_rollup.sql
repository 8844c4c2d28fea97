SELECT
    (4 - bit_count(grouping(anio, mes, vendor, ratecode_id)))::INT AS depth,
    anio, mes, vendor AS vendor_id, ratecode_id,
    count(*) AS trips,
    sum(fare_amount)::DECIMAL(20, 2) AS fares,
    sum(tip_amount)::DECIMAL(20, 2) AS tips,
    sum(tolls_amount)::DECIMAL(20, 2) AS tolls,
    sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM (
    SELECT
        *,
        year(fecha)::INT AS anio,
        month(fecha)::INT AS mes,
        coalesce(try_cast(vendor_id AS INT), 0) AS vendor,
        coalesce(try_cast(rate AS INT), 0) AS ratecode_id
    FROM priced
)
GROUP BY ROLLUP (anio, mes, vendor, ratecode_id)
HAVING count(*) > 0
