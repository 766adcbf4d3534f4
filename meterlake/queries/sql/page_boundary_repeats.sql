WITH ties AS (
    SELECT source, load_id, page_offset, page_limit, pickup_text,
           bool_or(record_no = 1) AS opens_page, bool_or(record_no = page_rows) AS closes_page,
           list(to_json([vendor_id, dropoff_text, amount_text, count_text])::VARCHAR) AS records
    FROM api_texts GROUP BY ALL
)
SELECT b.source, b.load_id, b.page_offset, b.pickup_text,
       len(a.records) AS tied_before, len(b.records) AS tied_after,
       len(list_filter(b.records, lambda r: list_contains(a.records, r))) AS repeated_records
FROM ties a JOIN ties b
  ON a.source = b.source AND a.load_id = b.load_id AND a.page_offset + a.page_limit = b.page_offset
WHERE a.closes_page AND b.opens_page AND a.pickup_text = b.pickup_text
