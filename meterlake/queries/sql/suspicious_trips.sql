SELECT *, count(*) OVER vendor AS vendor_trips,
       avg((passenger_count > 8)::INT) OVER vendor AS vendor_suspicious_share
FROM silver
WINDOW vendor AS (PARTITION BY source, vendor_id)
QUALIFY passenger_count > 8
