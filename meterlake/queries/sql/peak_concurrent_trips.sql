WITH changes AS (
    SELECT source, pickup_datetime AS moment, 1 AS change FROM silver_in_period
    UNION ALL
    SELECT source, dropoff_datetime, -1 FROM silver_in_period
    UNION ALL
    SELECT unnest(['yellow', 'green']), trip_date::TIMESTAMP, 0 FROM period_dates
),
levels AS (
    SELECT source, moment::DATE AS service_date,
           (sum(change) OVER (PARTITION BY source ORDER BY moment))::BIGINT AS peak_trips,
           moment AS peak_at
    FROM changes
)
SELECT * FROM levels WHERE peak_trips > 0
QUALIFY row_number() OVER (PARTITION BY source, service_date ORDER BY peak_trips DESC, peak_at) = 1
