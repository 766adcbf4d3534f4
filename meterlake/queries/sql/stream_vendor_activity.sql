WITH pickups AS (
    SELECT *, pickup_datetime > lag(pickup_datetime) OVER in_order + INTERVAL 30 MINUTE AS opens
    FROM trip_arrivals WHERE pickup_datetime IS NOT NULL
    WINDOW in_order AS (PARTITION BY feed, vendor_id ORDER BY pickup_datetime)
)
SELECT feed, vendor_id, min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup,
       count(*) AS trips
FROM (SELECT *, count(*) FILTER (opens)
                    OVER (PARTITION BY feed, vendor_id ORDER BY pickup_datetime) AS spell
      FROM pickups)
GROUP BY feed, vendor_id, spell
