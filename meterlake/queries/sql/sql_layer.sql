SELECT vendor_id AS vendorid, passenger_count, total_amount,
       pickup_datetime AS tpep_pickup_datetime, dropoff_datetime AS tpep_dropoff_datetime
FROM silver_in_period WHERE source = 'yellow'
