SELECT contract_source_system_id AS contract_id, count(*) AS row_count,
       coalesce(sum(conformed_value), 0)::DECIMAL(26, 5) AS total_value,
       min(batch_no) AS first_batch_no, max(batch_no) AS last_batch_no
FROM ledger WHERE NOT EXISTS (SELECT 1 FROM contracts WHERE contract_id = contract_source_system_id)
GROUP BY ALL
