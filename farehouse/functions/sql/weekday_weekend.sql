SELECT tpep_pickup_datetime, dayofweek(fecha)::INT AS dia_semana, isodow(fecha) > 5 AS es_finde
FROM judged
