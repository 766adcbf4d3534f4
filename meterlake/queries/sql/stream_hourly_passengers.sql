SELECT feed, date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS trips,
       avg(passenger_count) AS avg_passenger_count
FROM clean_arrivals WHERE arrived_at <= hour_start + INTERVAL 25 HOUR GROUP BY ALL
