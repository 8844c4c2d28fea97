SELECT tpep_pickup_datetime, minutes FROM judged
