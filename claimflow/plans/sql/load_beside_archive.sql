WITH RECURSIVE {decided},
loaded AS (
    SELECT business_date, batch_no, conformed_value FROM ledger
    UNION ALL SELECT business_date, batch_no, conformed_value FROM decided WHERE outcome = 'added'
)
SELECT if(business_date < DATE '2024-01-01', 'archive', 'active') AS layer, batch_no, count(*) AS row_count,
       coalesce(sum(conformed_value), 0)::DECIMAL(26, 5) AS total_value
FROM loaded GROUP BY ALL
