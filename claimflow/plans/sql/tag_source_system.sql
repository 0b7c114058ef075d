SELECT source_system, claim_id, contract_source_system, contract_id, 'Europe 3' AS source_label FROM claims
