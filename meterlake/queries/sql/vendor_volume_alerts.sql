SELECT *, if(total_trips > baseline, 'surge', 'drop') AS alert
FROM (SELECT *, avg(total_trips) OVER (PARTITION BY vendor_id, isodow(trip_date) ORDER BY trip_date
                                       ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS baseline
      FROM vendor_days)
WHERE trip_date >= DATE '2023-01-29' AND abs(total_trips - baseline) >= 4
  AND (total_trips >= 2 * baseline OR total_trips <= baseline / 2)
