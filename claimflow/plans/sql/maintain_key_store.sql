WITH {replies},
runs AS (SELECT batch_no, row_number() OVER (ORDER BY batch_no) AS run FROM (SELECT DISTINCT batch_no FROM claim_batches)),
stems AS (
    SELECT regexp_replace(claim_id, '^[A-Z_]+', '') AS lookup_text, min(batch_no) AS first_batch_no, min(run) AS first_run,
           2 * ((SELECT count(*) FROM runs) - min(run) + 1) AS allowed_calls
    FROM claim_batches JOIN runs USING (batch_no) WHERE claim_id IS NOT NULL GROUP BY 1
),
first_usable AS (
    SELECT lookup_text, min(call_no) AS call_no, arg_min(digest, call_no) AS nse_id
    FROM (SELECT *, row_number() OVER (PARTITION BY lookup_text ORDER BY requested_at, request_id) AS call_no FROM replies)
    WHERE digest <> '' GROUP BY lookup_text
)
SELECT stems.lookup_text, nse_id, first_batch_no, runs.batch_no AS resolved_batch_no, coalesce(call_no, allowed_calls) AS calls
FROM stems
LEFT JOIN first_usable ON first_usable.lookup_text = stems.lookup_text AND call_no <= allowed_calls
LEFT JOIN runs ON run = first_run + (call_no - 1) // 2
