SELECT vendor_id, pickup_datetime::DATE AS trip_date, count(*)::INT AS total_trips,
       count(*) > avg(count(*)) OVER () AS is_above_average
FROM api_silver WHERE source = 'yellow' GROUP BY 1, 2
