SELECT source, load_id, page_offset, page_offset // page_limit + 1 AS page_number, page_rows,
       (sum(page_rows) OVER (one_load ORDER BY page_offset))::BIGINT AS running_rows,
       (sum(page_rows) OVER one_load)::BIGINT AS load_rows
FROM api_pages
WINDOW one_load AS (PARTITION BY source, load_id)
