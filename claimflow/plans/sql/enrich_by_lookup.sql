WITH {replies},
latest AS (
    SELECT * FROM replies QUALIFY row_number() OVER (PARTITION BY lookup_text ORDER BY requested_at DESC, request_id DESC) = 1
),
asking AS (
    SELECT arrival_id, contract_id, regexp_replace(claim_id, '^[A-Z_]+', '') AS lookup_text
    FROM claim_batches AS claim SEMI JOIN contracts AS contract ON {matches}
)
SELECT asking.*, digest AS nse_id,
       CASE WHEN asking.lookup_text IS NULL THEN 'no_id' WHEN verdict IS NULL THEN 'no_reply'
            WHEN verdict IN ('no_response', 'http_error') THEN 'error' ELSE verdict END AS outcome
FROM asking LEFT JOIN latest ON latest.lookup_text = asking.lookup_text
