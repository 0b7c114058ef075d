-- Without the run's time.
WITH RECURSIVE chosen AS (SELECT * FROM claims AS claim SEMI JOIN contracts AS contract ON {matches}),
{mapped}
SELECT * EXCLUDE (source_label) REPLACE (coalesce(source_label, 'Europe 3') AS contract_source_system),
       source_label IS NOT NULL AS label_found
FROM (SELECT {transaction_columns}, source_label FROM mapped LEFT JOIN source_systems AS s ON s.source_system = policy_system)
