WITH names AS (
    SELECT 'contracts' AS table_name, column_name FROM (DESCRIBE contracts)
    UNION ALL SELECT 'claims', column_name FROM (DESCRIBE claims)
    UNION ALL SELECT 'ledger', column_name FROM (DESCRIBE ledger)
),
cells AS (
    SELECT 'contracts' AS table_name, * FROM (SELECT COLUMNS(*)::TEXT FROM contracts)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'claims', * FROM (SELECT COLUMNS(*)::TEXT FROM claims)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'ledger', * FROM (SELECT COLUMNS(*)::TEXT FROM ledger)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(cells.column_name) AS row_count, row_count - count(value) AS null_count,
       count(*) FILTER (value = '') AS blank_count, count(DISTINCT value) + least(null_count, 1) AS distinct_count
FROM names LEFT JOIN cells USING (table_name, column_name) GROUP BY table_name, column_name
