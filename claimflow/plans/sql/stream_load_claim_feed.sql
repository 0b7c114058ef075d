WITH {typed_claims}
SELECT source_system, if(bad_columns = '', 'accepted', split_part(bad_columns, ',', 1)) AS verdict, count(*) AS line_count,
       coalesce(sum(amount) FILTER (bad_columns = ''), 0)::DECIMAL(26, 5) AS total_amount
FROM typed_claims GROUP BY ALL
