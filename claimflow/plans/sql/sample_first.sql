SELECT * FROM ledger ORDER BY ALL NULLS FIRST LIMIT 1
