WITH copies AS (
    SELECT * EXCLUDE (is_api), count(*) FILTER (is_api) AS a, count(*) FILTER (NOT is_api) AS e
    FROM (SELECT true AS is_api, nullif(vendor_id, '') AS vendor_id, pickup_datetime,
                 dropoff_datetime, total_amount, passenger_count
          FROM api_core WHERE source = 'yellow'
          UNION ALL
          SELECT false, vendor_id, pickup_datetime, dropoff_datetime, total_amount, reported_count
          FROM exported
          WHERE source = 'yellow' AND pickup_datetime >= (SELECT since FROM period)
            AND dropoff_datetime <= (SELECT until FROM period))
    GROUP BY ALL
)
SELECT pickup_datetime::DATE AS trip_date, sum(a)::BIGINT AS api_trips,
       sum(e)::BIGINT AS export_trips, sum(least(a, e))::BIGINT AS matched,
       api_trips - matched AS only_api, export_trips - matched AS only_export
FROM copies GROUP BY 1
