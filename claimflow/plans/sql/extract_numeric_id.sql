SELECT claim_id, TRY_CAST(regexp_extract(claim_id, '^[A-Z_]*\s*([+-]?\d+)\s*$', 1) AS INTEGER) AS source_system_id FROM claims
