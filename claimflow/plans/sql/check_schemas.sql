WITH stored AS (
    SELECT 'contracts' AS table_name, column_name, column_type FROM (DESCRIBE contracts)
    UNION ALL SELECT 'claims', column_name, column_type FROM (DESCRIBE claims)
    UNION ALL SELECT 'contract_feed', column_name, column_type FROM (DESCRIBE contract_feed)
    UNION ALL SELECT 'claim_feed', column_name, column_type FROM (DESCRIBE claim_feed)
)
SELECT table_name, column_name,
       CASE WHEN column_name = 'contract_id' THEN 'bigint' WHEN column_name = 'amount' THEN 'decimal(16,5)'
            WHEN column_name = 'creation_date' THEN 'timestamp'
            WHEN column_name IN ('insured_period_from', 'insured_period_to', 'date_of_loss') THEN 'date'
            ELSE 'string' END AS expected_type,
       {spark_type} AS actual_type,
       if(expected_type = actual_type, 'pass', 'fail') AS status
FROM stored WHERE column_name <> 'line_id'
