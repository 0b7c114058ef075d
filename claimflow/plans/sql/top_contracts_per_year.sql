WITH totals AS (
    SELECT year(business_date)::INTEGER AS business_year, contract_source_system, contract_source_system_id,
           count(*) AS row_count, sum(conformed_value)::DECIMAL(26, 5) AS total_value
    FROM ledger WHERE business_date IS NOT NULL AND conformed_value IS NOT NULL GROUP BY ALL
)
SELECT business_year,
       (row_number() OVER (PARTITION BY business_year
                           ORDER BY total_value DESC, contract_source_system_id, contract_source_system))::INTEGER AS place,
       contract_source_system, contract_source_system_id, row_count, total_value,
       total_value::DOUBLE / nullif(sum(total_value) OVER (PARTITION BY business_year), 0)::DOUBLE AS year_share
FROM totals QUALIFY place <= 10
