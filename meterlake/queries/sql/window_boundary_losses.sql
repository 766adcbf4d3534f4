SELECT *
FROM (SELECT (SELECT min(window_id) FROM load_windows
              WHERE pickup_datetime BETWEEN start_date AND end_date) AS window_id, *
      FROM audit
      WHERE NOT EXISTS (FROM load_windows
                        WHERE pickup_datetime >= start_date AND dropoff_datetime <= end_date))
WHERE window_id IS NOT NULL
