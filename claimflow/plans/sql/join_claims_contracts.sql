SELECT claim.*, contract_type, insured_period_from, insured_period_to, contract.creation_date AS contract_creation_date
FROM claims AS claim JOIN contracts AS contract ON {matches}
