WITH versions AS (
    SELECT 'archived' AS ledger_version, * FROM ledger
    UNION ALL SELECT 'repaired', * EXCLUDE (repair) FROM ({repair_missing_digests})
    UNION ALL SELECT 'compacted', * EXCLUDE (copies, in_conflict) FROM ({compact_ledger})
),
sealed AS (SELECT unnest(['archived', 'repaired', 'compacted']) AS ledger_version, * FROM ledger),
copies AS (
    SELECT * EXCLUDE (is_sealed), count(*) FILTER (is_sealed) AS sealed_rows, count(*) FILTER (NOT is_sealed) AS found_rows
    FROM (SELECT *, true AS is_sealed FROM sealed UNION ALL SELECT *, false FROM versions) GROUP BY ALL
)
SELECT ledger_version, batch_no, sum(sealed_rows)::BIGINT AS sealed_rows, sum(found_rows)::BIGINT AS found_rows,
       CASE WHEN sum(found_rows) = 0 THEN 'missing' WHEN bool_or(sealed_rows <> found_rows) THEN 'changed'
            ELSE 'intact' END AS status
FROM copies GROUP BY ledger_version, batch_no
