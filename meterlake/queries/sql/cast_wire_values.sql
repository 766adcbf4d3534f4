SELECT vendor_id AS vendorid, pickup_datetime AS tpep_pickup_datetime,
       dropoff_datetime AS tpep_dropoff_datetime,
       total_amount::FLOAT AS total_amount, passenger_count::FLOAT AS passenger_count
FROM api_trips WHERE source = 'yellow'
