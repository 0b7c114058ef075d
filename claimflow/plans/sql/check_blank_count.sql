SELECT 'claim_batches' AS table_name, 'blank_count' AS check_name, 'claim_type' AS column_name,
       coalesce(sum(found), 0)::BIGINT AS observed, coalesce(sum(declared_blank_types), 0)::BIGINT AS expected,
       if(bool_or(found <> declared_blank_types), 'fail', 'pass') AS status
FROM (
    SELECT declared_blank_types, (SELECT count(*) FROM claim_batches AS c WHERE c.delivery_id = d.delivery_id AND claim_type = '') AS found
    FROM deliveries AS d WHERE declared_blank_types IS NOT NULL
)
