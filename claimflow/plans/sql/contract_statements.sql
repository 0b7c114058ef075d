SELECT contract.source_system, contract.contract_id, count(claim.contract_id) AS claim_rows,
       coalesce(sum(amount) FILTER (direction = 'COINSURANCE'), 0)::DECIMAL(26, 5) AS coinsurance_amount,
       coalesce(sum(amount) FILTER (direction = 'REINSURANCE'), 0)::DECIMAL(26, 5) AS reinsurance_amount,
       coalesce(sum(amount) FILTER (direction = 'UNKNOWN'), 0)::DECIMAL(26, 5) AS unknown_amount,
       min(date_of_loss) AS first_loss, max(date_of_loss) AS last_loss
FROM (SELECT DISTINCT source_system, contract_id FROM contracts WHERE source_system IS NOT NULL AND contract_id IS NOT NULL)
    AS contract
LEFT JOIN (SELECT *, {transaction_direction} AS direction FROM claims) AS claim ON {matches}
GROUP BY 1, 2
