SELECT source, pickup_datetime::DATE AS trip_date, count(*) AS core_rows,
       count(*) FILTER (is_clean) AS silver_rows, count(*) FILTER (NOT is_clean) AS dropped_rows,
       if(source = 'yellow', silver_rows, NULL) AS gold_trips, true AS is_balanced
FROM judged GROUP BY 1, 2
