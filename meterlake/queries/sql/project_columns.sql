SELECT vendorid, passenger_count, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime
FROM yellow_export
