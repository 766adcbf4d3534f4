SELECT *, trips / sum(trips) OVER market AS trip_share,
       revenue / nullif(sum(revenue) OVER market, 0) AS revenue_share,
       (rank() OVER (market ORDER BY trips DESC))::INT AS trip_rank
FROM (SELECT source, strftime(pickup_datetime, '%Y-%m') AS pickup_month, vendor_id,
             count(*) AS trips, sum(total_amount) AS revenue
      FROM silver GROUP BY ALL)
WINDOW market AS (PARTITION BY source, pickup_month)
