WITH observed AS (
    SELECT delivery_id, count(*) AS arrived, count(*) FILTER (claim_type = '') AS blanks FROM claim_batches GROUP BY ALL
)
SELECT delivery_id, coalesce(arrived, 0) AS observed_rows, declared_rows,
       coalesce(blanks, 0) AS observed_blank_types, declared_blank_types,
       CASE WHEN batch_no IS NULL THEN 'unlisted'
            WHEN declared_rows <> observed_rows OR declared_blank_types <> observed_blank_types THEN 'fail'
            WHEN declared_rows IS NULL OR declared_blank_types IS NULL THEN 'undeclared' ELSE 'pass' END AS status
FROM observed FULL JOIN deliveries USING (delivery_id)
