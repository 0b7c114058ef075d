WITH judged AS (
    SELECT *, epoch_us(received_at) - epoch_us(creation_date) > 168 * 3600 * 1000000::BIGINT AS late
    FROM claim_batches WHERE creation_date IS NOT NULL
)
SELECT timezone('UTC', creation_date)::DATE AS claim_day, {transaction_direction} AS transaction_direction,
       count(*) FILTER (NOT late) AS on_time_rows, coalesce(sum(amount) FILTER (NOT late), 0)::DECIMAL(26, 5) AS on_time_amount,
       count(*) FILTER (late) AS late_rows, coalesce(sum(amount) FILTER (late), 0)::DECIMAL(26, 5) AS late_amount
FROM judged GROUP BY ALL
