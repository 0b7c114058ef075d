SELECT claim.*, contract.source_system AS found_source_system, contract_type, insured_period_from, insured_period_to,
       contract.creation_date AS contract_creation_date,
       (claim.contract_source_system = contract.source_system) IS TRUE AS same_system
FROM claims AS claim JOIN contracts AS contract ON claim.contract_id = contract.contract_id
