SELECT *, if(business_date < DATE '2023-01-01', 'archive', 'active') AS layer,
       CASE WHEN layer = 'archive' THEN year(business_date)::INTEGER END AS archive_year
FROM ledger
