SELECT *, (row_number() OVER (
    PARTITION BY batch_no
    ORDER BY contract_source_system, contract_source_system_id, nse_id NULLS FIRST, source_system_id NULLS FIRST,
             transaction_type, transaction_direction NULLS FIRST, conformed_value NULLS FIRST, business_date NULLS FIRST,
             creation_date NULLS FIRST, system_timestamp NULLS FIRST))::INTEGER AS row_no
FROM ledger QUALIFY row_no <= 20
