WITH names AS (
    SELECT ['pickup_datetime', 'dropoff_datetime', 'total_amount', 'passenger_count'] AS fields
),
texts AS (
    SELECT *, count(*) AS n
    FROM (SELECT source, unnest((SELECT fields FROM names)) AS field,
                 unnest([pickup_text, dropoff_text, amount_text, count_text]) AS text,
                 unnest([pickup_datetime IS NOT NULL, dropoff_datetime IS NOT NULL,
                         total_amount IS NOT NULL, passenger_count IS NOT NULL]) AS is_valid
          FROM exported)
    GROUP BY ALL
)
SELECT source, field,
       coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS missing_values,
       coalesce(sum(n) FILTER (is_valid), 0)::BIGINT AS valid_values,
       coalesce(sum(n) FILTER (text IS NOT NULL AND NOT is_valid), 0)::BIGINT AS malformed_values,
       first(text ORDER BY n DESC, text) FILTER (text IS NOT NULL AND NOT is_valid) AS example
FROM (SELECT source, unnest(fields) AS field
      FROM (SELECT unnest(['yellow', 'green']) AS source, fields FROM names))
LEFT JOIN texts USING (source, field)
GROUP BY ALL
