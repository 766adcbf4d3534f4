WITH cells AS (
    SELECT source, present,
           unnest(['vendor_id', 'pickup_datetime', 'dropoff_datetime',
                   'total_amount', 'passenger_count']) AS column_name,
           unnest([vendor_id]) AS text,
           unnest([NULL, pickup_datetime, dropoff_datetime]) AS moment,
           unnest([NULL, NULL, NULL, total_amount, passenger_count])::DOUBLE AS number
    FROM (VALUES ('yellow'), ('green')) feeds (source)
    LEFT JOIN (SELECT *, true AS present FROM audit) USING (source)
)
SELECT source, column_name, count(text) + count(moment) + count(number) AS filled_values,
       count(present) - filled_values AS null_values,
       count(DISTINCT text) + count(DISTINCT moment) + count(DISTINCT number) AS distinct_values,
       avg(number) AS mean, stddev_samp(number) AS stddev, min(number) AS min, max(number) AS max,
       min(moment) AS earliest, max(moment) AS latest
FROM cells GROUP BY 1, 2
