WITH kept AS (
    SELECT *, count(*) OVER copies AS copies FROM ledger WHERE nse_id <> ''
    WINDOW copies AS (PARTITION BY {transaction_columns})
    QUALIFY row_number() OVER (copies ORDER BY batch_no, system_timestamp NULLS LAST) = 1
)
SELECT *, count(*) OVER (PARTITION BY contract_source_system, contract_source_system_id, nse_id) > 1 AS in_conflict FROM kept
UNION ALL
SELECT *, 1, false FROM ledger WHERE coalesce(nse_id, '') = ''
