WITH covered AS (
    SELECT window_id, window_id = min(window_id) OVER (PARTITION BY tpep_pickup_datetime) AS is_new
    FROM yellow_trips JOIN load_windows
      ON tpep_pickup_datetime >= start_date AND tpep_pickup_datetime < end_date + INTERVAL 1 SECOND
)
SELECT window_id, count(is_new) AS trips_covered, count(*) FILTER (is_new) AS trips_added,
       (sum(count(*) FILTER (is_new)) OVER (ORDER BY window_id))::BIGINT AS table_rows
FROM load_windows LEFT JOIN covered USING (window_id)
GROUP BY window_id
