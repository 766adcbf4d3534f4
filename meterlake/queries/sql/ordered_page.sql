SELECT vendor_id, pickup_datetime AS tpep_pickup_datetime,
       dropoff_datetime AS tpep_dropoff_datetime, total_amount, passenger_count
FROM audit_in_period WHERE source = 'yellow'
ORDER BY 2, 3, 1 NULLS FIRST, 4 NULLS FIRST, 5 NULLS FIRST
LIMIT 50000 OFFSET 1000
