-- Without the run's time.
WITH RECURSIVE {replies},
latest AS (
    SELECT lookup_text, nullif(digest, '') AS service_key FROM replies
    QUALIFY row_number() OVER (PARTITION BY lookup_text ORDER BY requested_at DESC, request_id DESC) = 1
),
chosen AS (SELECT * FROM claim_batches AS claim SEMI JOIN contracts AS contract ON {matches}),
{mapped}
SELECT {transaction_columns}, nse_id IS NOT NULL AS published
FROM (SELECT mapped.* REPLACE (service_key AS nse_id) FROM mapped LEFT JOIN latest ON lookup_text = stem)
