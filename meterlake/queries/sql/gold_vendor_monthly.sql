SELECT vendor_id, strftime(trip_date, '%Y-%m') AS trip_month,
       sum(total_trips)::BIGINT AS total_trips,
       sum(total_trips) > avg(sum(total_trips)) OVER () AS is_above_average
FROM gold GROUP BY 1, 2
