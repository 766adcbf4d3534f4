SELECT source, total_amount, count(*) AS estimated_trips,
       (sum(count(*)) OVER (PARTITION BY source))::BIGINT AS source_amounts
FROM audit WHERE total_amount IS NOT NULL GROUP BY 1, 2
QUALIFY estimated_trips * 200 >= source_amounts
