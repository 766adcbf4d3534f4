WITH sides AS (
    SELECT source, vendor_id, pickup_datetime, dropoff_datetime,
           total_amount::FLOAT AS total_amount, passenger_count::FLOAT AS passenger_count,
           'api' AS origin
    FROM api_core
    UNION ALL
    SELECT source, vendor_id, pickup_datetime, dropoff_datetime, total_amount::FLOAT,
           reported_count::FLOAT, 'export'
    FROM exported
    WHERE pickup_datetime >= (SELECT since FROM period)
      AND dropoff_datetime <= (SELECT until FROM period)
),
unpaired AS (
    SELECT *, sum(if(origin = 'export', 1, -1)) OVER ride AS lacking
    FROM sides
    WINDOW ride AS (PARTITION BY source, nullif(vendor_id, ''), pickup_datetime, dropoff_datetime),
           equals AS (PARTITION BY source, nullif(vendor_id, ''), pickup_datetime, dropoff_datetime,
                                   total_amount, passenger_count
                      ORDER BY origin ROWS UNBOUNDED PRECEDING)
    QUALIFY sum(if(origin = 'export', 1, -1)) OVER equals > 0
)
SELECT * FROM sides WHERE origin = 'api'
UNION ALL
SELECT * EXCLUDE (lacking) FROM unpaired
QUALIFY row_number() OVER (
    PARTITION BY source, vendor_id, pickup_datetime, dropoff_datetime
    ORDER BY total_amount DESC NULLS LAST, passenger_count DESC NULLS LAST) <= lacking
