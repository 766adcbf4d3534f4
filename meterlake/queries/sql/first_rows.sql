SELECT * FROM silver
ORDER BY pickup_datetime, dropoff_datetime, vendor_id NULLS FIRST, total_amount, passenger_count,
         source
LIMIT 20
