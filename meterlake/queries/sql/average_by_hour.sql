SELECT hour(pickup_datetime)::INT AS hour, avg(passenger_count) AS avg_passenger_count
FROM exported GROUP BY 1 ORDER BY 1 NULLS FIRST
