SELECT feed, date_trunc('hour', arrived_at) AS arrival_hour, count(*) AS arrived_rows,
       count(*) - count(*) FILTER (total_amount >= 0 AND passenger_count IS NOT NULL
                                   AND pickup_datetime < dropoff_datetime) AS rejected_rows,
       count(*) FILTER (delay > 3600) AS late_rows, count(*) FILTER (delay < 0) AS future_rows,
       max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(arrived_at) - epoch_us(dropoff_datetime)) / 1e6 AS delay
      FROM trip_arrivals)
GROUP BY ALL
