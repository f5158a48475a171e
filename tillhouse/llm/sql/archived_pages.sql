WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS digest,
        row_number() OVER copies = 1 AS is_response, first_value(page_id) OVER copies AS response
    FROM pages
    WINDOW copies AS (PARTITION BY coalesce(html, '') ORDER BY page_id DESC NULLS LAST)
), coded AS (
    SELECT *,
        [(('0x' || substr(digest, 1 + i // 8 * 10, 10))::BIGINT >> (35 - i % 8 * 5)) & 31 FOR i IN range(32)]
            AS digits
    FROM payloads
)
SELECT page_id, payload_bytes,
    array_to_string([substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', 1 + d, 1) FOR d IN digits], '')
        AS payload_digest,
    CASE WHEN is_response THEN 'response' ELSE 'revisit' END AS record_type,
    CASE WHEN NOT is_response THEN response END AS refers_to
FROM coded
