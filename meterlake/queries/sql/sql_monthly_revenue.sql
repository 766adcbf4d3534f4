SELECT month(dropoff_datetime)::INT AS month, count(*) AS trips, sum(total_amount) AS revenue,
       sum(total_amount) / count(*) AS avg_trip_amount,
       avg(sum(total_amount)) OVER () AS avg_monthly_revenue
FROM silver_in_period WHERE source = 'yellow' GROUP BY 1 ORDER BY 1
