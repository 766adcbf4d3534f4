WITH final_core AS (
    SELECT * FROM audit ANTI JOIN reloaded_days ON feed = source AND day = pickup_datetime::DATE
    UNION ALL BY NAME
    FROM latest_reloads
    UNION ALL BY NAME
    SELECT feed AS source, * EXCLUDE (feed, arrived_at) FROM trip_arrivals
),
days AS (
    SELECT source, vendor_id, pickup_datetime::DATE AS trip_date, count(*) AS core_rows,
           count(*) FILTER (is_clean) AS silver_rows,
           coalesce(sum(total_amount::DOUBLE) FILTER (is_clean), 0) AS revenue,
           CASE WHEN source = 'yellow' THEN nullif(silver_rows, 0)::INT END AS total_trips
    FROM (SELECT *, total_amount >= 0 AND passenger_count IS NOT NULL
                    AND pickup_datetime < dropoff_datetime AS is_clean
          FROM final_core)
    GROUP BY 1, 2, 3
)
SELECT *, total_trips > avg(total_trips) OVER () AS is_above_average,
       CASE WHEN total_trips IS NOT NULL
            THEN sum(total_trips) OVER (PARTITION BY vendor_id, year(trip_date), month(trip_date))
       END::BIGINT AS month_trips
FROM days
