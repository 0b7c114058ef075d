-- Without the run's time.
WITH RECURSIVE failed(source_system) AS (
    SELECT source_system FROM contracts GROUP BY source_system, contract_id HAVING count(*) > 1
    UNION SELECT contract_source_system FROM claims
          GROUP BY source_system, claim_id, contract_source_system, contract_id HAVING count(*) > 1
    UNION SELECT contract.source_system FROM claims AS claim JOIN contracts AS contract ON {matches} WHERE claim_id IS NULL
),
chosen AS (
    SELECT claim.* FROM claims AS claim
    JOIN (SELECT * FROM contracts ANTI JOIN failed USING (source_system)) AS contract ON {matches}
),
{mapped}
SELECT policy_system AS run_system, {transaction_columns} FROM mapped
