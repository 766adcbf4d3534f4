SELECT vendor_id, trip_date, total_trips::BIGINT AS total_trips FROM gold
