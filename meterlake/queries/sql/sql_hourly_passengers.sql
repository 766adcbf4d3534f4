SELECT hour(pickup_datetime)::INT AS hour, count(*) AS trips,
       avg(passenger_count) AS avg_passenger_count
FROM silver_in_period WHERE source = 'yellow' AND month(pickup_datetime) = 5 GROUP BY 1 ORDER BY 1
