-- Without the run's time.
WITH RECURSIVE chosen AS (SELECT * FROM claim_batches AS claim SEMI JOIN contracts AS contract ON {matches}),
{mapped}
SELECT arrival_id, batch_no, {transaction_columns} FROM mapped
