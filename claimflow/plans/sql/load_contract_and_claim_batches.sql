-- Without the run's time.
WITH RECURSIVE sightings AS (
    SELECT source_system, contract_id, min(batch_no) AS known_since
    FROM (
        SELECT source_system, contract_id, batch_no FROM contract_batches
        UNION ALL
        SELECT source_system, contract_id, -2147483648 FROM contracts
    )
    GROUP BY ALL
),
chosen AS (
    SELECT claim.* REPLACE (greatest(batch_no, known_since) AS batch_no), claim.batch_no AS arrived_batch_no
    FROM claim_batches AS claim JOIN sightings AS contract ON {matches}
),
{mapped},
unanimous AS (
    SELECT * FROM mapped ANTI JOIN ledger USING (contract_source_system, contract_source_system_id, nse_id)
    WHERE nse_id IS NOT NULL
    QUALIFY count(DISTINCT {payload}) OVER (PARTITION BY contract_id, nse_id, batch_no) = 1
)
SELECT {transaction_columns}, batch_no, arrived_batch_no FROM unanimous
QUALIFY row_number() OVER (PARTITION BY contract_id, nse_id ORDER BY batch_no, arrived_batch_no) = 1
