-- Without the run's time.
WITH withdrawn AS (SELECT max(batch_no) AS batch_no FROM (SELECT DISTINCT batch_no FROM claim_batches ORDER BY 1 LIMIT 2)),
others AS (SELECT * FROM claim_batches ANTI JOIN withdrawn USING (batch_no)),
with_it AS MATERIALIZED ({incremental_load}),
without_it AS MATERIALIZED (WITH claim_batches AS (FROM others) FROM ({incremental_load}))
SELECT 'removed' AS change, * FROM (FROM with_it EXCEPT ALL FROM without_it)
UNION ALL
SELECT 'added', * FROM (FROM without_it EXCEPT ALL FROM with_it)
