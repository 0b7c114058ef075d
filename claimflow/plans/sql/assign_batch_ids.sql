SELECT *, date_trunc('month', timezone('UTC', creation_date))::DATE AS batch_month,
       (dense_rank() OVER (ORDER BY batch_month NULLS LAST) + (SELECT coalesce(max(batch_no), 0) FROM ledger))::INTEGER AS batch_no
FROM claims
