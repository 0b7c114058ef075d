WITH nulls AS (
    UNPIVOT (
        SELECT count(*) - count(COLUMNS(['transaction_direction', 'conformed_value', 'business_date', 'creation_date',
                                         'system_timestamp']))
        FROM ledger
    ) ON COLUMNS(*) INTO NAME column_name VALUE observed
)
SELECT 'ledger' AS table_name, 'has_nulls' AS check_name, column_name, observed, NULL::BIGINT AS expected,
       if(observed = 0, 'warn', 'pass') AS status
FROM nulls
