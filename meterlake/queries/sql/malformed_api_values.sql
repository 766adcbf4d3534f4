SELECT source, fetch_id, record_no, field, raw_value
FROM (SELECT source, fetch_id, record_no,
             unnest(['pickup_datetime', 'dropoff_datetime', 'total_amount', 'passenger_count'])
                 AS field,
             unnest([pickup_text, dropoff_text, amount_text, count_text]) AS raw_value,
             unnest([pickup_datetime IS NULL, dropoff_datetime IS NULL,
                     total_amount IS NULL, passenger_count IS NULL]) AS is_untyped
      FROM api_trips)
WHERE raw_value IS NOT NULL AND is_untyped
