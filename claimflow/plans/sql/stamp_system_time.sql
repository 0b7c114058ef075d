-- Without the run's time.
SELECT source_system, claim_id, contract_source_system, contract_id FROM claims
