WITH months AS (
    SELECT source, date_trunc('month', dropoff_datetime) AS month, count(*) AS trips,
           sum(exact_amount::DECIMAL(14, 2))::DECIMAL(24, 2) AS revenue
    FROM exported GROUP BY ALL
)
SELECT m.source, strftime(m.month, '%Y-%m') AS dropoff_month, m.trips, m.revenue,
       (m.revenue - p.revenue)::DECIMAL(24, 2) AS revenue_change
FROM months m LEFT JOIN months p ON p.source = m.source AND p.month = m.month - INTERVAL 1 MONTH
