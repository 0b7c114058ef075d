WITH RECURSIVE chosen AS (SELECT * FROM claim_batches WHERE contract_id IS NOT NULL AND claim_id IS NOT NULL),
{mapped}
SELECT contract_id, nse_id, arrival_id, batch_no, claim_id, amount, count(*) OVER (PARTITION BY contract_id, nse_id) AS copies
FROM mapped ANTI JOIN ledger USING (contract_source_system, contract_source_system_id, nse_id)
QUALIFY row_number() OVER (PARTITION BY contract_id, nse_id ORDER BY batch_no, arrival_id) = 1
