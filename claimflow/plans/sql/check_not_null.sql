WITH observations AS (
    SELECT 'transactions', 'not_null', unnest(['contract_source_system', 'contract_source_system_id', 'transaction_type', 'nse_id']),
           unnest([0, 0, 0, count(*) - count(claim_id)]), 0
    FROM claims AS claim JOIN contracts AS contract ON {matches}
)
{verdicts}
