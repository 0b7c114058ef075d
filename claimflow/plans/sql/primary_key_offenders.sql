SELECT 'claims' AS table_name, source_system, claim_id, contract_source_system, contract_id, count(*) AS row_count,
       count(DISTINCT (claim_type, date_of_loss, amount, creation_date)) AS versions
FROM claims GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'contracts', source_system, NULL, NULL, contract_id, count(*),
       count(DISTINCT (contract_type, insured_period_from, insured_period_to, creation_date))
FROM contracts GROUP BY source_system, contract_id HAVING count(*) > 1
