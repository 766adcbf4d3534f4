SELECT * FROM silver ANTI JOIN reloaded_days ON feed = source AND day = pickup_datetime::DATE
UNION ALL
SELECT vendor_id, pickup_datetime, dropoff_datetime, total_amount::DOUBLE,
       trunc(passenger_count)::INT, source
FROM latest_reloads
WHERE total_amount >= 0 AND passenger_count IS NOT NULL AND pickup_datetime < dropoff_datetime
