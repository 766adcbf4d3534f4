-- Each page's payload with its SHA-1 in Base32, and the first page that has the same payload.
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + ((('0x' || substr(sha1(payload), 1 + digit // 8 * 10, 10))::BIGINT
                     >> (35 - digit % 8 * 5)) & 31)]
           FOR digit IN range(32)], '') AS payload_digest,
       if(page_id IS NOT DISTINCT FROM first_id, 'response', 'revisit') AS record_type,
       nullif(first_id, page_id) AS refers_to
FROM payloads
