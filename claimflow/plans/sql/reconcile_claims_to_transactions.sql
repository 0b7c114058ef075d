WITH {counted_claims}
SELECT source_system, date_trunc('month', timezone('UTC', creation_date))::DATE AS creation_month,
       count(*) AS claim_rows, coalesce(sum(amount), 0)::DECIMAL(26, 5) AS claim_amount,
       count(*) FILTER (matches = 0) AS dropped_rows,
       coalesce(sum(amount) FILTER (matches = 0), 0)::DECIMAL(26, 5) AS dropped_amount,
       sum(greatest(matches - 1, 0))::BIGINT AS extra_rows,
       coalesce(sum(amount * greatest(matches - 1, 0)), 0)::DECIMAL(26, 5) AS extra_amount,
       sum(matches)::BIGINT AS transaction_rows, coalesce(sum(amount * matches), 0)::DECIMAL(26, 5) AS transaction_amount
FROM counted_claims GROUP BY ALL
