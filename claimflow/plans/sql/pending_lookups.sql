WITH {replies},
stems AS (
    SELECT regexp_replace(claim_id, '^[A-Z_]+', '') AS lookup_text, count(*) AS claim_rows
    FROM claim_batches WHERE claim_id IS NOT NULL GROUP BY ALL
)
SELECT lookup_text, claim_rows, count(request_id) AS attempts, max(requested_at) AS last_requested_at,
       last(http_status ORDER BY requested_at, request_id) AS last_http_status
FROM stems LEFT JOIN replies USING (lookup_text)
GROUP BY lookup_text, claim_rows HAVING count(*) FILTER (digest <> '') = 0
