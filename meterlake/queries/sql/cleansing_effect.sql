SELECT source, strftime(dropoff_datetime, '%Y-%m') AS dropoff_month,
       count(*) AS trips_before, count(*) FILTER (is_clean) AS trips_after,
       sum(total_amount) AS revenue_before, sum(total_amount) FILTER (is_clean) AS revenue_after,
       avg(trunc(passenger_count)) AS avg_passengers_before,
       avg(trunc(passenger_count)) FILTER (is_clean) AS avg_passengers_after
FROM judged
WHERE pickup_datetime >= (SELECT since FROM period)
  AND dropoff_datetime <= (SELECT until FROM period)
GROUP BY ALL
