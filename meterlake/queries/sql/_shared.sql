-- Relations that the other statements build on. Each uses only those it names.
WITH
audit AS (
    SELECT 'yellow' AS source, vendor_id, tpep_pickup_datetime AS pickup_datetime,
           tpep_dropoff_datetime AS dropoff_datetime, total_amount, passenger_count
    FROM yellow_trips
    UNION ALL
    SELECT 'green', * FROM green_trips
),
judged AS (
    SELECT *,
           coalesce(total_amount >= 0 AND passenger_count IS NOT NULL
                    AND pickup_datetime < dropoff_datetime, false) AS is_clean
    FROM audit
),
silver AS (
    SELECT vendor_id, pickup_datetime, dropoff_datetime, total_amount::DOUBLE AS total_amount,
           trunc(passenger_count)::INT AS passenger_count, source
    FROM judged WHERE is_clean
),
period AS (
    SELECT TIMESTAMP '2023-01-01 00:00:00' AS since, TIMESTAMP '2023-05-31 23:59:59' AS until
),
audit_in_period AS (
    FROM audit
    WHERE pickup_datetime >= (SELECT since FROM period)
      AND dropoff_datetime <= (SELECT until FROM period)
),
silver_in_period AS (
    FROM silver
    WHERE pickup_datetime >= (SELECT since FROM period)
      AND dropoff_datetime <= (SELECT until FROM period)
),
banded AS (
    SELECT *,
           least((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) // 300000000 * 5,
                 120)::INT AS band_minutes
    FROM silver
),
gold AS (
    SELECT vendor_id, pickup_datetime::DATE AS trip_date, count(*)::INT AS total_trips,
           count(*) > avg(count(*)) OVER () AS is_above_average
    FROM silver WHERE source = 'yellow' GROUP BY 1, 2
),
period_dates AS (
    SELECT unnest(generate_series(since, until, INTERVAL 1 DAY))::DATE AS trip_date FROM period
),
vendor_days AS (
    SELECT v.vendor_id, v.trip_date, coalesce(g.total_trips, 0)::BIGINT AS total_trips
    FROM (SELECT vendor_id, unnest((SELECT list(trip_date) FROM period_dates)) AS trip_date
          FROM (SELECT DISTINCT vendor_id FROM gold SEMI JOIN period_dates USING (trip_date))) v
    LEFT JOIN gold g ON g.vendor_id IS NOT DISTINCT FROM v.vendor_id AND g.trip_date = v.trip_date
),
clean_arrivals AS (
    SELECT * REPLACE (total_amount::DOUBLE AS total_amount,
                      trunc(passenger_count)::INT AS passenger_count)
    FROM trip_arrivals
    WHERE total_amount >= 0 AND passenger_count IS NOT NULL AND pickup_datetime < dropoff_datetime
),
latest_reloads AS (
    SELECT feed AS source, * EXCLUDE (feed, reloaded_at)
    FROM trip_reloads WHERE pickup_datetime IS NOT NULL
    QUALIFY reloaded_at = max(reloaded_at) OVER (PARTITION BY feed, pickup_datetime::DATE)
),
reloaded_days AS (
    SELECT DISTINCT source AS feed, pickup_datetime::DATE AS day FROM latest_reloads
),
fetches AS (
    SELECT *,
           CASE WHEN http_status = 200 AND json_valid(body)
                THEN json_type(body) = 'ARRAY'
                     AND len(list_filter(json_type(body, '$[*]'), lambda t: t <> 'OBJECT')) = 0
                ELSE false END AS usable
    FROM (SELECT 'yellow' AS source, 'tpep' AS prefix, * FROM yellow_api_pages
          UNION ALL
          SELECT 'green', 'lpep', * FROM green_api_pages)
),
api_pages AS (
    SELECT *, json_array_length(CASE WHEN usable THEN body END)::BIGINT AS page_rows
    FROM fetches WHERE usable
    QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY source, load_id, page_offset)
),
api_records AS (
    SELECT source, prefix, fetch_id, load_id, page_offset, page_limit, page_rows,
           generate_subscripts(records, 1)::INT AS record_no, unnest(records) AS record
    FROM (SELECT *, from_json(body, '["MAP(VARCHAR, VARCHAR)"]') AS records FROM api_pages)
),
api_texts AS (
    SELECT * EXCLUDE (record, fields), fields['vendorid'] AS vendor_id,
           fields[prefix || '_pickup_datetime'] AS pickup_text,
           fields[prefix || '_dropoff_datetime'] AS dropoff_text,
           fields['total_amount'] AS amount_text, fields['passenger_count'] AS count_text
    FROM (SELECT *, map(list_transform(map_keys(record), lambda k: lower(k)),
                        map_values(record)) AS fields
          FROM api_records)
),
api_trips AS (
    SELECT * EXCLUDE (times, numbers), times[1] AS pickup_datetime, times[2] AS dropoff_datetime,
           numbers[1] AS total_amount, numbers[2] AS passenger_count
    FROM (
        SELECT *,
               list_transform([pickup_text, dropoff_text], lambda t: CASE
                   WHEN regexp_full_match(
                            t, ' *\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})? *')
                   THEN try_cast(trim(t) AS TIMESTAMP) END) AS times,
               list_transform([amount_text, count_text], lambda t: CASE
                   WHEN regexp_full_match(t, ' *-?\d{1,9}(\.\d+)? *')
                   THEN try_cast(t AS DOUBLE) END) AS numbers
        FROM api_texts)
),
api_core AS (
    FROM api_trips
    WHERE pickup_datetime >= (SELECT since FROM period)
      AND dropoff_datetime <= (SELECT until FROM period)
),
followed AS (
    SELECT source, load_id, page_offset, row_number() OVER in_order AS page_number
    FROM api_pages
    WINDOW in_order AS (PARTITION BY source, load_id ORDER BY page_offset
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) FILTER (page_rows >= page_limit) OVER in_order = page_offset // page_limit
),
api_silver AS (
    FROM api_core
    WHERE total_amount >= 0 AND passenger_count IS NOT NULL AND pickup_datetime < dropoff_datetime
),
file_lines AS (
    SELECT file_id, feed, line_no,
           list_transform(
               regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda f: nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END,
                                '')) AS fields
    FROM (SELECT file_id, feed, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
          FROM (SELECT *, list_filter(regexp_split_to_array(ltrim(csv_text, chr(65279)), '\r?\n'),
                                      lambda line: line <> '') AS lines
                FROM export_files))
),
landed AS (
    SELECT file_id, feed,
           fields[list_position(header, 'vendorid')] AS vendorid,
           fields[list_position(header, 'pickup_datetime')] AS pickup_datetime,
           fields[list_position(header, 'dropoff_datetime')] AS dropoff_datetime,
           fields[list_position(header, 'passenger_count')] AS passenger_count,
           fields[list_position(header, 'total_amount')] AS total_amount
    FROM file_lines
    JOIN (SELECT file_id,
                 list_transform(fields, lambda f: regexp_replace(lower(f), '^[tl]pep_', ''))
                     AS header
          FROM file_lines WHERE line_no = 1) USING (file_id)
    WHERE line_no > 1
),
csv_texts (origin, source, vendor_id, pickup_text, dropoff_text, count_text, trip_distance,
           store_and_fwd_flag, pulocationid, payment_type, amount_text, last_field) AS (
    SELECT 'export', 'yellow', nullif(COLUMNS(*), '') FROM yellow_export
    UNION ALL
    SELECT 'export', 'green', nullif(COLUMNS(*), '') FROM green_export
    UNION ALL
    SELECT 'file', feed, vendorid, pickup_datetime, dropoff_datetime, passenger_count,
           NULL, NULL, NULL, NULL, total_amount, NULL
    FROM landed
),
csv_trips AS (
    SELECT * EXCLUDE (times, numbers), times[1] AS pickup_datetime, times[2] AS dropoff_datetime,
           numbers[1] AS exact_amount, numbers[1]::DOUBLE AS total_amount,
           numbers[2]::DOUBLE AS reported_count, trunc(numbers[2]::DOUBLE)::INT AS passenger_count
    FROM (
        SELECT *,
               list_transform([pickup_text, dropoff_text], lambda t: CASE
                   WHEN regexp_full_match(
                            t, ' *\d\d/\d\d/\d{4} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AaPp][Mm] *')
                   THEN try_strptime(upper(trim(t)), '%m/%d/%Y %I:%M:%S %p') END) AS times,
               list_transform([amount_text, count_text], lambda t: CASE
                   WHEN regexp_full_match(replace(t, ',', ''), ' *-?\d{1,9}(\.\d+)? *')
                   THEN trim(replace(t, ',', '')) END) AS numbers
        FROM csv_texts)
),
exported AS (FROM csv_trips WHERE origin = 'export'),
monthly_totals AS (
    SELECT origin, month(dropoff_datetime)::INT AS month,
           sum(exact_amount::DECIMAL(22, 12))::DOUBLE AS total
    FROM csv_trips WHERE source = 'yellow' GROUP BY ALL
),
monthly_statistics AS (
    SELECT origin, count(total) AS count, avg(total) AS mean, stddev_samp(total) AS stddev,
           min(total) AS min, max(total) AS max
    FROM (VALUES ('export'), ('file')) origins (origin) LEFT JOIN monthly_totals USING (origin)
    GROUP BY origin
)
