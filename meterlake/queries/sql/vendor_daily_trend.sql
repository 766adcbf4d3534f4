SELECT *, avg(total_trips) OVER (vendor ORDER BY trip_date ROWS 6 PRECEDING) AS avg_7_days,
       (sum(total_trips) OVER (vendor ORDER BY trip_date))::BIGINT AS running_trips,
       total_trips > avg(total_trips) OVER vendor AS is_above_own_average
FROM vendor_days
WINDOW vendor AS (PARTITION BY vendor_id)
