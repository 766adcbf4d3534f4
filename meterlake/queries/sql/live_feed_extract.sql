SELECT source, vendor_id, pickup_datetime, dropoff_datetime,
       total_amount::FLOAT AS total_amount, passenger_count::FLOAT AS passenger_count
FROM api_core JOIN followed USING (source, load_id, page_offset)
