typed_contract_values AS (
    SELECT line_id, source_system,
           CASE WHEN regexp_full_match(contract_id, '[+-]?[0-9]+') THEN TRY_CAST(contract_id AS BIGINT) END AS contract_id,
           contract_type,
           CASE WHEN regexp_full_match(COLUMNS('insured_period'), '\d\d?\.\d\d?\.\d{4}')
                AND NOT contains(COLUMNS('insured_period'), '0000')
                THEN try_strptime(COLUMNS('insured_period'), '%d.%m.%Y')::DATE END,
           CASE WHEN regexp_full_match(creation_date, '\d\d?\.\d\d?\.\d{4} \d\d?:\d\d?') AND NOT contains(creation_date, '0000')
                THEN timezone('UTC', try_strptime(creation_date, '%d.%m.%Y %H:%M')) END AS creation_date
    FROM contract_feed
),
typed_contracts AS (
    SELECT t.*, concat_ws(',',
        CASE WHEN t.contract_id IS NULL AND f.contract_id IS NOT NULL THEN 'contract_id' END,
        CASE WHEN t.insured_period_from IS NULL AND f.insured_period_from IS NOT NULL THEN 'insured_period_from' END,
        CASE WHEN t.insured_period_to IS NULL AND f.insured_period_to IS NOT NULL THEN 'insured_period_to' END,
        CASE WHEN t.creation_date IS NULL AND f.creation_date IS NOT NULL THEN 'creation_date' END) AS bad_columns
    FROM typed_contract_values AS t JOIN contract_feed AS f USING (line_id)
)
