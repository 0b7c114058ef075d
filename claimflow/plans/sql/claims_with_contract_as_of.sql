WITH {extract_contracts},
choices AS (
    SELECT arrival_id, 'change' AS origin, change_id, contract_type, insured_period_from, insured_period_to,
           contract.received_at AS known_from
    FROM claim_batches AS claim JOIN contract_batches AS contract ON {matches} AND contract.received_at <= claim.received_at
    UNION ALL BY NAME
    SELECT arrival_id, 'extract' AS origin, contract_type, insured_period_from, insured_period_to
    FROM claim_batches AS claim JOIN extract_contracts AS contract ON {matches}
    UNION ALL BY NAME
    SELECT arrival_id, 'none' AS origin FROM claim_batches
)
SELECT * EXCLUDE (known_from) FROM choices
QUALIFY row_number() OVER (PARTITION BY arrival_id ORDER BY origin, known_from DESC, change_id DESC) = 1
