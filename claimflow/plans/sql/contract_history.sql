WITH starts AS (
    SELECT * FROM contract_batches WHERE source_system IS NOT NULL AND contract_id IS NOT NULL
    QUALIFY lag((contract_type, insured_period_from, insured_period_to))
                OVER (PARTITION BY source_system, contract_id ORDER BY received_at, change_id)
            IS DISTINCT FROM (contract_type, insured_period_from, insured_period_to)
)
SELECT source_system, contract_id, (row_number() OVER in_order)::INTEGER AS version_no, change_id, contract_type,
       insured_period_from, insured_period_to, received_at AS known_from, lead(received_at) OVER in_order AS known_to
FROM starts WINDOW in_order AS (PARTITION BY source_system, contract_id ORDER BY received_at, change_id)
