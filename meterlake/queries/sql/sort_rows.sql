SELECT vendor_id, trip_date, total_trips::BIGINT AS total_trips
FROM gold ORDER BY trip_date, vendor_id NULLS FIRST
