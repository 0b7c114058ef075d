typed_claim_values AS (
    SELECT line_id, source_system, claim_id, contract_source_system,
           CASE WHEN regexp_full_match(contract_id, '[+-]?[0-9]+') THEN TRY_CAST(contract_id AS BIGINT) END AS contract_id,
           claim_type,
           CASE WHEN regexp_full_match(date_of_loss, '\d\d?\.\d\d?\.\d{4}') AND NOT contains(date_of_loss, '0000')
                THEN try_strptime(date_of_loss, '%d.%m.%Y')::DATE END AS date_of_loss,
           CASE WHEN regexp_full_match(amount, '[+-]?\d+(\.\d+)?')
                THEN TRY_CAST(round(TRY_CAST(regexp_extract(amount, '[^.]*(\.\d{1,6})?') AS DECIMAL(38, 6)), 5) AS DECIMAL(16, 5))
                END AS amount,
           CASE WHEN regexp_full_match(creation_date, '\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?') AND NOT contains(creation_date, '0000')
                THEN timezone('UTC', try_strptime(creation_date, '%Y-%m-%d %H:%M:%S')) END AS creation_date
    FROM claim_feed
),
typed_claims AS (
    SELECT t.*, concat_ws(',',
        CASE WHEN t.contract_id IS NULL AND f.contract_id IS NOT NULL THEN 'contract_id' END,
        CASE WHEN t.date_of_loss IS NULL AND f.date_of_loss IS NOT NULL THEN 'date_of_loss' END,
        CASE WHEN t.amount IS NULL AND f.amount IS NOT NULL THEN 'amount' END,
        CASE WHEN t.creation_date IS NULL AND f.creation_date IS NOT NULL THEN 'creation_date' END) AS bad_columns
    FROM typed_claim_values AS t JOIN claim_feed AS f USING (line_id)
)
