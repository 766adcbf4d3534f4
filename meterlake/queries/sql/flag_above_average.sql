SELECT * REPLACE (total_trips::BIGINT AS total_trips) FROM gold
