WITH pairs AS (SELECT claim.* FROM claims AS claim JOIN contracts AS contract ON {matches}),
observations(table_name, check_name, column_name, observed) AS (
    SELECT unnest(['contracts', 'claims', 'transactions']), 'schema', '*', 0::BIGINT
    UNION ALL SELECT 'contracts', 'primary_key', '*', count(*) - count(DISTINCT (source_system, contract_id)) FROM contracts
    UNION ALL SELECT 'claims', 'primary_key', '*',
        count(*) - count(DISTINCT (source_system, claim_id, contract_source_system, contract_id)) FROM claims
    UNION ALL SELECT 'transactions', 'not_null',
        unnest(['contract_source_system', 'contract_source_system_id', 'transaction_type', 'nse_id']),
        unnest([0, 0, 0, count(*) - count(claim_id)]) FROM pairs
    UNION ALL SELECT 'transactions', 'has_nulls',
        unnest(['transaction_direction', 'system_timestamp', 'conformed_value', 'business_date', 'creation_date']),
        unnest([0, 0, count(*) - count(amount), count(*) - count(date_of_loss), count(*) - count(creation_date)]) FROM pairs
),
report AS (
    SELECT *, CASE WHEN check_name = 'has_nulls' THEN if(observed = 0, 'warn', 'pass')
                   ELSE if(observed > 0, 'fail', 'pass') END AS status
    FROM observations
)
SELECT *, bool_and(status <> 'fail') OVER () AS published FROM report
