WITH days AS (
    SELECT contract_source_system, contract_source_system_id, business_date, count(*) AS day_rows,
           coalesce(sum(conformed_value), 0)::DECIMAL(26, 5) AS day_value
    FROM ledger WHERE business_date IS NOT NULL GROUP BY ALL
)
SELECT *, (sum(day_value) OVER in_order)::DECIMAL(26, 5) AS balance,
       (sum(day_value) OVER (in_order RANGE INTERVAL 364 DAYS PRECEDING))::DECIMAL(26, 5) AS trailing_year_value
FROM days WINDOW in_order AS (PARTITION BY contract_source_system, contract_source_system_id ORDER BY business_date)
