SELECT periodo, if(unlisted = 0, 'OK', format('ALERTA — {:,} huérfanos', unlisted)) AS estado
FROM (
    SELECT periodo, count(*) FILTER (vendor_id NOT BETWEEN 0 AND 2) AS unlisted
    FROM judged
    GROUP BY ALL
)
