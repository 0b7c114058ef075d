SELECT * FROM ledger WHERE nse_id IS NULL
