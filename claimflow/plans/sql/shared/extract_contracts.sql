extract_contracts AS (
    SELECT * FROM contracts WHERE source_system IS NOT NULL AND contract_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY source_system, contract_id
        ORDER BY creation_date DESC NULLS LAST, insured_period_to DESC NULLS LAST,
                 insured_period_from DESC NULLS LAST, contract_type DESC NULLS LAST) = 1
)
