WITH payloads AS (SELECT page_id, coalesce(html, '') AS html FROM pages),
held AS (
    SELECT *, CASE WHEN strlen(html) >= 1000 THEN max(page_id) OVER (PARTITION BY html) ELSE page_id END AS holder
    FROM payloads
)
SELECT page_id,
       strlen(html) AS payload_bytes,
       sha1(html) AS payload_digest,
       CASE WHEN holder IS DISTINCT FROM page_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN holder IS DISTINCT FROM page_id THEN holder END AS refers_to
FROM held
