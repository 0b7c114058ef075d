(source_system_id, transaction_type, transaction_direction, conformed_value, business_date, creation_date)
