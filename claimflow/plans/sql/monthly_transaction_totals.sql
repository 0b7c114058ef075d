SELECT (3 - grouping(business_month) - grouping(transaction_direction) - grouping(transaction_type))::INTEGER AS depth,
       business_month, transaction_direction, transaction_type, count(*) AS row_count,
       count(DISTINCT (contract_source_system, contract_source_system_id)) AS contract_count,
       coalesce(sum(conformed_value), 0)::DECIMAL(26, 5) AS total_value, max(conformed_value) AS largest_value
FROM (SELECT *, date_trunc('month', business_date)::DATE AS business_month FROM ledger)
GROUP BY ROLLUP (business_month, transaction_direction, transaction_type) HAVING count(*) > 0
