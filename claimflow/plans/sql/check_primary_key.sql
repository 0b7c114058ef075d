WITH observations AS (
    SELECT 'contracts', 'primary_key', '*', count(*) - count(DISTINCT (source_system, contract_id)), 0 FROM contracts
    UNION ALL SELECT 'claims', 'primary_key', '*',
        count(*) - count(DISTINCT (source_system, claim_id, contract_source_system, contract_id)), 0 FROM claims
    UNION ALL SELECT 'ledger', 'primary_key', '*',
        count(*) - count(DISTINCT (contract_source_system, contract_source_system_id, nse_id)), 0 FROM ledger
)
{verdicts}
