SELECT 'revenue' AS report, unnest(['count', 'mean', 'stddev', 'min', 'max']) AS item,
       unnest([count, mean, stddev, min, max]) AS value
FROM monthly_statistics WHERE origin = 'file'
UNION ALL
SELECT 'passengers', hour(pickup_datetime)::VARCHAR, avg(passenger_count)
FROM csv_trips WHERE origin = 'file' AND month(pickup_datetime) = 5 GROUP BY 2
