SELECT vendor_id, pickup_datetime AS tpep_pickup_datetime,
       dropoff_datetime AS tpep_dropoff_datetime, passenger_count, trip_distance,
       store_and_fwd_flag, pulocationid, payment_type, total_amount, last_field AS airport_fee
FROM exported WHERE source = 'yellow'
