WITH quartiles AS (
    SELECT source, band_minutes,
           list(total_amount ORDER BY total_amount)[(count(*) + 3) // 4] AS q1,
           list(total_amount ORDER BY total_amount)[(3 * count(*) + 3) // 4] AS q3
    FROM banded GROUP BY ALL
)
SELECT source, vendor_id, pickup_datetime, dropoff_datetime, total_amount, band_minutes, q1, q3
FROM banded JOIN quartiles USING (source, band_minutes)
WHERE total_amount < q1 - 3 * (q3 - q1) OR total_amount > q3 + 3 * (q3 - q1)
