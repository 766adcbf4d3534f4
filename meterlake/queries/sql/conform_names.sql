SELECT * RENAME (vendorid AS vendor_id, lpep_pickup_datetime AS pickup_datetime,
                 lpep_dropoff_datetime AS dropoff_datetime)
FROM green_export
