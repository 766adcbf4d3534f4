SELECT hour(pickup_datetime)::INT AS hour, avg(passenger_count) AS avg_passenger_count
FROM exported WHERE month(pickup_datetime) = 5 GROUP BY 1 ORDER BY 1
