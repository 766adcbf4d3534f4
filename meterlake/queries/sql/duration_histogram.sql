SELECT source, band_minutes, count(*) AS trips, avg(total_amount) AS avg_amount,
       sum(count(*)) OVER (PARTITION BY source ORDER BY band_minutes)
           / sum(count(*)) OVER (PARTITION BY source) AS cumulative_share
FROM banded GROUP BY 1, 2
