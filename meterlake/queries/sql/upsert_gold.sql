WITH rebuilt AS (
    SELECT vendor_id, pickup_datetime::DATE AS trip_date, count(*)::INT AS total_trips,
           count(*) > avg(count(*)) OVER () AS is_above_average
    FROM (SELECT vendor_id, pickup_datetime FROM silver WHERE source = 'yellow'
          UNION ALL
          SELECT vendor_id, pickup_datetime FROM clean_arrivals WHERE feed = 'yellow')
    GROUP BY 1, 2
)
SELECT r.*,
       CASE WHEN g.total_trips IS NULL THEN 'inserted'
            WHEN g.total_trips <> r.total_trips THEN 'recounted'
            WHEN g.is_above_average <> r.is_above_average THEN 'reflagged'
            ELSE 'unchanged' END AS change
FROM rebuilt r
LEFT JOIN gold g ON g.vendor_id IS NOT DISTINCT FROM r.vendor_id AND g.trip_date = r.trip_date
