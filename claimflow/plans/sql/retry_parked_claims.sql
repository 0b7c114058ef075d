WITH parked AS (
    SELECT arrival_id, batch_no, claim_id, contract_source_system, contract_id,
           (SELECT min(contract.batch_no) FROM contract_batches AS contract WHERE {matches}) AS released_batch_no
    FROM claim_batches AS claim WHERE NOT EXISTS (SELECT 1 FROM contracts AS contract WHERE {matches})
)
SELECT *, CASE WHEN released_batch_no IS NOT NULL THEN 'released'
               WHEN contract_id IS NULL OR contract_source_system IS NULL THEN 'no_key' ELSE 'waiting' END AS status
FROM parked WHERE released_batch_no IS NULL OR released_batch_no > batch_no
