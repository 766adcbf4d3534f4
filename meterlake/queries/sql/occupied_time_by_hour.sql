WITH overlapping AS (
    SELECT *, epoch_us(least(dropoff_datetime, hour_start + INTERVAL 1 HOUR))
              - epoch_us(greatest(pickup_datetime, hour_start)) AS micros
    FROM (SELECT *, unnest(range(date_trunc('hour', pickup_datetime), dropoff_datetime,
                                 INTERVAL 1 HOUR)) AS hour_start
          FROM silver_in_period)
)
SELECT source, hour_start, count(*) AS trips, sum(micros) / 1e6 AS occupied_seconds,
       sum(total_amount * micros / (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)))
           AS revenue
FROM overlapping GROUP BY ALL
