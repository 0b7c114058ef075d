SELECT count(*) AS distinct_keys FROM (SELECT DISTINCT source_system, claim_id, contract_source_system, contract_id FROM claims)
