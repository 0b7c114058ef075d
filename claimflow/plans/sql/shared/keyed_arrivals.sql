keyed_arrivals AS (
    SELECT * FROM claim_batches
    WHERE source_system IS NOT NULL AND claim_id IS NOT NULL AND contract_source_system IS NOT NULL AND contract_id IS NOT NULL
)
