WITH classified AS (SELECT batch_no, {transaction_type} AS kind, {transaction_direction} AS direction FROM claim_batches),
cells AS (
    SELECT *, unnest(['COINSURANCE', 'REINSURANCE', 'UNKNOWN']) AS transaction_direction
    FROM (SELECT batch_no, unnest(['Corporate', 'Private', 'Unknown']) AS transaction_type FROM classified GROUP BY batch_no)
),
shares AS (
    SELECT batch_no, transaction_type, transaction_direction,
           count(*) FILTER (kind = transaction_type AND direction = transaction_direction) AS claim_rows,
           claim_rows / count(*) AS batch_share,
           (SELECT count(*) FROM ledger AS l WHERE l.transaction_type = cells.transaction_type
                AND l.transaction_direction = cells.transaction_direction)
               / (SELECT greatest(count(*), 1) FROM ledger) AS ledger_share
    FROM cells JOIN classified USING (batch_no) GROUP BY batch_no, transaction_type, transaction_direction
)
SELECT *, sum(abs(batch_share - ledger_share)) OVER (PARTITION BY batch_no) / 2 AS batch_distance FROM shares
