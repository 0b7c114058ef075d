WITH running AS (
    SELECT contract_source_system, contract_id, arrival_id, batch_no,
           (sum(amount) OVER so_far)::DECIMAL(26, 5) AS running_total, count(*) OVER so_far AS claims_so_far
    FROM claim_batches WHERE contract_source_system IS NOT NULL AND contract_id IS NOT NULL AND amount IS NOT NULL
    WINDOW so_far AS (PARTITION BY contract_source_system, contract_id ORDER BY batch_no, arrival_id)
)
SELECT * FROM running WHERE running_total >= 100000
QUALIFY row_number() OVER (PARTITION BY contract_source_system, contract_id ORDER BY claims_so_far) = 1
