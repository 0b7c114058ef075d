WITH offsets AS (
    SELECT *, timezone('Europe/Berlin', creation_date) AS created, timezone('Europe/Berlin', system_timestamp) AS stamped,
           datediff('hour', timezone('UTC', creation_date), created) AS created_offset,
           datediff('hour', timezone('UTC', system_timestamp), stamped) AS stamped_offset
    FROM ledger
)
SELECT contract_source_system_id, nse_id, conformed_value::TEXT AS conformed_value_text,
       business_date::TEXT AS business_date_text,
       strftime(created, '%Y-%m-%dT%H:%M:%S.%g') || printf('+%02d:00', created_offset) AS creation_date_text,
       strftime(stamped, '%Y-%m-%dT%H:%M:%S.%g') || printf('+%02d:00', stamped_offset) AS system_timestamp_text,
       list_count([contract_source_system, contract_source_system_id::TEXT, source_system_id::TEXT, transaction_type,
                   transaction_direction, conformed_value::TEXT, business_date::TEXT, created::TEXT, stamped::TEXT,
                   nse_id])::INTEGER AS field_count
FROM offsets
