SELECT claim_id, contract_id AS contract_source_system_id, amount AS conformed_value FROM claims
