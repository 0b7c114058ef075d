-- Without the run's time.
WITH RECURSIVE {decided}
SELECT {transaction_columns}, batch_no FROM ledger
UNION ALL
SELECT {transaction_columns}, batch_no FROM decided WHERE outcome = 'added'
