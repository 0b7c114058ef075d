SELECT b.batch_no, year(business_date)::INTEGER AS business_year,
       count(*) FILTER (l.batch_no = b.batch_no) AS added_rows,
       coalesce(sum(conformed_value) FILTER (l.batch_no = b.batch_no), 0)::DECIMAL(26, 5) AS added_value,
       count(*) AS balance_rows, coalesce(sum(conformed_value), 0)::DECIMAL(26, 5) AS balance_value
FROM (SELECT DISTINCT batch_no FROM ledger) AS b JOIN ledger AS l ON l.batch_no <= b.batch_no GROUP BY 1, 2
