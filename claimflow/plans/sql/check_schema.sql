WITH expected AS (
    SELECT lower(unnest({published_fields})) AS column_name,
           unnest(['string', 'bigint', 'int', 'string', 'string', 'decimal(16,5)', 'date', 'timestamp', 'timestamp', 'string'])
               AS expected_type
)
SELECT 'ledger' AS table_name, column_name, expected_type, {spark_type} AS actual_type,
       if(expected_type = actual_type, 'pass', 'fail') AS status
FROM expected LEFT JOIN (DESCRIBE ledger) USING (column_name)
