SELECT *, (SELECT coalesce(max(batch_no), 0) + 1 FROM ledger) AS batch_no FROM claims
