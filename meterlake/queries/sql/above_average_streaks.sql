WITH flagged AS (
    SELECT *, lag(trip_date) OVER (PARTITION BY vendor_id ORDER BY trip_date)
                  IS DISTINCT FROM trip_date - 1 AS opens_run
    FROM gold WHERE is_above_average
)
SELECT vendor_id, min(trip_date) AS first_date, max(trip_date) AS last_date,
       count(*)::INT AS days, sum(total_trips)::BIGINT AS trips
FROM (SELECT *, sum(opens_run::INT) OVER (PARTITION BY vendor_id ORDER BY trip_date) AS run
      FROM flagged)
GROUP BY vendor_id, run
