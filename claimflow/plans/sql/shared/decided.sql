-- decided: every arrival as a transaction, with its outcome.
chosen AS (
    SELECT *, EXISTS (SELECT 1 FROM contracts AS contract WHERE {matches}) AS matched FROM claim_batches AS claim
),
{mapped},
incoming AS (SELECT *, {payload} AS payload FROM mapped),
opening AS (
    SELECT contract_source_system_id AS contract_id, nse_id, {payload} AS payload
    FROM ledger WHERE contract_source_system = 'Europe 3'
),
offers AS (
    SELECT contract_id, nse_id, batch_no, count(DISTINCT payload) AS payloads,
           min(arrival_id) AS first_arrival, any_value(payload) AS payload
    FROM incoming WHERE matched AND nse_id IS NOT NULL GROUP BY ALL
),
stored AS (
    SELECT contract_id, nse_id, payload, NULL::INTEGER AS batch_no FROM opening
    UNION ALL
    SELECT contract_id, nse_id, arg_min(payload, batch_no), min(batch_no)
    FROM offers ANTI JOIN opening USING (contract_id, nse_id) WHERE payloads = 1 GROUP BY ALL
),
decided AS (
    SELECT i.*, CASE
        WHEN NOT matched THEN 'unmatched'
        WHEN claim_id IS NULL THEN 'null_key'
        WHEN EXISTS (SELECT 1 FROM stored AS s WHERE s.contract_id = i.contract_id AND s.nse_id = i.nse_id
                     AND coalesce(s.batch_no < i.batch_no, true) AND s.payload IS NOT DISTINCT FROM i.payload)
            THEN 'duplicate'
        WHEN EXISTS (SELECT 1 FROM stored AS s WHERE s.contract_id = i.contract_id AND s.nse_id = i.nse_id
                     AND coalesce(s.batch_no < i.batch_no, true))
            THEN 'conflict_with_ledger'
        WHEN payloads > 1 THEN 'conflict_in_batch'
        WHEN arrival_id = first_arrival THEN 'added'
        ELSE 'duplicate' END AS outcome
    FROM incoming AS i LEFT JOIN offers AS o
        ON o.contract_id = i.contract_id AND o.nse_id = i.nse_id AND o.batch_no = i.batch_no
)
