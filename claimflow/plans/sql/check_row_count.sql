SELECT 'claim_batches' AS table_name, 'row_count' AS check_name, '*' AS column_name,
       coalesce(sum(found), 0)::BIGINT AS observed, coalesce(sum(declared_rows), 0)::BIGINT AS expected,
       if(bool_or(found <> declared_rows), 'fail', 'pass') AS status
FROM (
    SELECT declared_rows, (SELECT count(*) FROM claim_batches AS c WHERE c.delivery_id = d.delivery_id) AS found
    FROM deliveries AS d WHERE declared_rows IS NOT NULL
)
