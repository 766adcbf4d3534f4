WITH silences AS (
    SELECT source, vendor_id, pickup_datetime AS silent_from,
           lead(pickup_datetime) OVER (PARTITION BY source, vendor_id ORDER BY pickup_datetime)
               AS silent_until
    FROM (SELECT DISTINCT source, vendor_id, pickup_datetime FROM audit_in_period)
)
SELECT source, vendor_id,
       (row_number() OVER (PARTITION BY source, vendor_id
                           ORDER BY silent_until - silent_from DESC, silent_from))::INT
           AS silence_rank,
       silent_from, silent_until,
       (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS silent_seconds
FROM silences WHERE silent_until IS NOT NULL
QUALIFY silence_rank <= 5
