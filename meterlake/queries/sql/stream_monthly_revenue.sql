SELECT feed, strftime(dropoff_datetime, '%Y-%m') AS dropoff_month, count(*) AS trips,
       sum(total_amount) AS revenue,
       sum(if(arrived_at::DATE > last_day(dropoff_datetime), total_amount, 0)) AS restated_revenue,
       avg(sum(total_amount)) OVER (PARTITION BY feed) AS avg_monthly_revenue
FROM clean_arrivals GROUP BY 1, 2
