WITH observations AS (
    SELECT 'claim_feed', 'decimal_scale', 'amount', count(*), 0
    FROM claim_feed WHERE length(rtrim(regexp_extract(amount, '\.(\d*)', 1), '0')) > 5
)
{verdicts}
