SELECT * EXCLUDE (arrived_at, feed), feed AS source FROM clean_arrivals
