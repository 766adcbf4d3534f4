SELECT source, vendor_id, pickup_datetime, dropoff_datetime, abs(total_amount) AS amount,
       count(*) FILTER (total_amount < 0) AS reversals,
       count(*) FILTER (total_amount > 0) AS charges,
       least(reversals, charges) AS matched,
       least(reversals, count(*) FILTER (is_clean)) AS matched_in_silver
FROM judged WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
HAVING reversals > 0
