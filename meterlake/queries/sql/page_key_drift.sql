WITH seen AS (
    SELECT source, lower(spelling) AS key_name, count(DISTINCT spelling) AS spellings,
           count(*) AS records_with, count(DISTINCT fetch_id) AS pages_with
    FROM (SELECT source, fetch_id, unnest(map_keys(record)) AS spelling FROM api_records)
    GROUP BY ALL
),
requested AS (
    SELECT source, true AS is_requested,
           unnest(['vendorid', 'passenger_count', 'total_amount',
                   prefix || '_pickup_datetime', prefix || '_dropoff_datetime']) AS key_name
    FROM (VALUES ('yellow', 'tpep'), ('green', 'lpep')) feeds (source, prefix)
),
filled AS (SELECT source, count(*) AS filled_pages FROM api_pages WHERE page_rows > 0 GROUP BY 1)
SELECT source, key_name, coalesce(is_requested, false) AS is_requested,
       coalesce(spellings, 0) AS spellings, coalesce(records_with, 0) AS records_with,
       coalesce(filled_pages, 0) - coalesce(pages_with, 0) AS pages_without
FROM (FROM seen FULL JOIN requested USING (source, key_name)) LEFT JOIN filled USING (source)
