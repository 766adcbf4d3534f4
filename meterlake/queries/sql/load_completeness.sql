WITH requested AS (
    SELECT source, load_id, page_limit, count(*) AS fetches,
           count(*) FILTER (NOT usable) AS failed_fetches, max(page_offset) AS last_offset
    FROM fetches GROUP BY ALL
),
came AS (
    SELECT source, load_id, list(page_offset) AS offsets,
           min(page_offset) FILTER (page_rows < page_limit) AS short_offset
    FROM api_pages GROUP BY ALL
),
loads AS (
    SELECT *,
           list_filter(generate_series(0, last_offset + page_limit, page_limit),
                       lambda o: NOT list_contains(coalesce(offsets, []), o)) AS absent
    FROM requested LEFT JOIN came USING (source, load_id)
)
SELECT source, load_id, fetches, failed_fetches, coalesce(len(offsets), 0) AS pages,
       len(list_filter(absent, lambda o: o <= coalesce(short_offset, last_offset)))
           AS missing_pages,
       short_offset IS NOT NULL AND missing_pages = 0 AS is_complete,
       CASE WHEN NOT is_complete THEN absent[1] END AS resume_offset
FROM loads
