WITH {published}
SELECT published.* EXCLUDE (status), 0 AS batch_no
FROM published ANTI JOIN ledger USING (contract_source_system, contract_source_system_id, nse_id)
WHERE status = 'ok'
QUALIFY row_number() OVER (
    PARTITION BY contract_source_system, contract_source_system_id, nse_id ORDER BY system_timestamp NULLS LAST, line_id) = 1
