-- Without the run's time.
WITH RECURSIVE chosen AS (SELECT * FROM claims AS claim SEMI JOIN contracts AS contract ON {matches}),
{mapped}
SELECT {transaction_columns}, (SELECT coalesce(max(batch_no), 0) + 1 FROM ledger) AS batch_no FROM mapped
