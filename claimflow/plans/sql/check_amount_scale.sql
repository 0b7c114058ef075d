WITH {typed_claims}
SELECT line_id, f.amount AS amount_text,
       CASE WHEN NOT regexp_full_match(f.amount, '[+-]?\d+(\.\d+)?') THEN 'not_a_number' WHEN t.amount IS NULL THEN 'overflow'
            WHEN length(rtrim(split_part(f.amount, '.', 2), '0')) > 5 THEN 'rounded' END AS problem,
       t.amount AS stored_amount
FROM claim_feed AS f JOIN typed_claims AS t USING (line_id) WHERE f.amount IS NOT NULL AND problem IS NOT NULL
