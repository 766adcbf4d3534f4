SELECT vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
       store_and_fwd_flag, pulocationid, payment_type, total_amount, source
FROM exported WHERE month(pickup_datetime) = 5
