SELECT ['vendor', 'month', 'source', 'fleet']
           [1 + bit_count(grouping(source, dropoff_month, vendor_id))] AS level,
       source, dropoff_month, vendor_id, count(*) AS trips,
       sum(passenger_count)::BIGINT AS passengers, sum(total_amount) AS revenue
FROM (SELECT *, strftime(dropoff_datetime, '%Y-%m') AS dropoff_month FROM silver)
GROUP BY ROLLUP (source, dropoff_month, vendor_id)
HAVING count(*) > 0
