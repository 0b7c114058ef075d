WITH {extract_contracts},
last_changes AS (
    SELECT * FROM contract_batches WHERE source_system IS NOT NULL AND contract_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_system, contract_id ORDER BY batch_no DESC, change_id DESC) = 1
)
SELECT *, 'kept' AS merge_action, NULL::INTEGER AS last_batch_no
FROM extract_contracts ANTI JOIN last_changes USING (source_system, contract_id)
UNION ALL
SELECT c.* EXCLUDE (change_id, batch_no, received_at), if(e.contract_id IS NULL, 'inserted', 'updated'), batch_no
FROM last_changes AS c LEFT JOIN extract_contracts AS e ON e.source_system = c.source_system AND e.contract_id = c.contract_id
