-- Every column but viaje_id, which may be any unique number.
SELECT
    fecha_id,
    vendor_id::INT AS vendor_id,
    pickup_location_id, dropoff_location_id,
    payment_id::INT AS payment_id,
    rate::INT AS ratecode_id,
    round_even(passenger_count, 0)::INT AS passenger_count,
    trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
    congestion_surcharge, airport_fee, total_amount, duracion_minutos,
    pickup_datetime, dropoff_datetime
FROM fact
