SELECT source_system, regexp_extract(claim_id, '^[A-Z_]*') AS prefix,
       CASE WHEN stem IS NULL THEN 'null' WHEN stem = '' THEN 'empty' WHEN NOT regexp_full_match(stem, '\d+') THEN 'other'
            WHEN TRY_CAST(stem AS INTEGER) IS NULL THEN 'too_large' WHEN stem LIKE '0_%' THEN 'padded'
            ELSE 'number' END AS stem_form,
       {transaction_direction} AS transaction_direction, count(*) AS claim_rows, min(claim_id) AS example_id
FROM (SELECT *, regexp_replace(claim_id, '^[A-Z_]+', '') AS stem FROM claims) GROUP BY ALL
