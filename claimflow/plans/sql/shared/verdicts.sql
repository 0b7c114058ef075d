SELECT table_name, check_name, column_name, observed::BIGINT AS observed, expected::BIGINT AS expected,
       if(observed = expected, 'pass', 'fail') AS status
FROM observations AS o(table_name, check_name, column_name, observed, expected)
