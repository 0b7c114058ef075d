texts AS (SELECT source_system_id::TEXT AS text FROM ledger),
{digests},
recomputed AS (SELECT ledger.*, digest FROM ledger LEFT JOIN digests ON text = source_system_id::TEXT)
