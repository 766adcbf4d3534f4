SELECT row_number() OVER in_order - 1 AS row_offset,
       (row_number() OVER in_order - 1) // 50000 + 1 AS page_number,
       vendor_id, pickup_datetime AS tpep_pickup_datetime,
       dropoff_datetime AS tpep_dropoff_datetime, total_amount, passenger_count
FROM audit_in_period WHERE source = 'yellow'
WINDOW in_order AS (ORDER BY pickup_datetime, dropoff_datetime, vendor_id NULLS FIRST,
                             total_amount NULLS FIRST, passenger_count NULLS FIRST)
