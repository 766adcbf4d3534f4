SELECT vendor_id AS vendorid, count_text AS passenger_count, amount_text AS total_amount,
       pickup_text AS tpep_pickup_datetime, dropoff_text AS tpep_dropoff_datetime
FROM api_texts WHERE source = 'yellow'
