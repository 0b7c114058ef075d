SELECT business_date, count(*) AS row_count, count(DISTINCT creation_date) AS creation_times,
       (business_date - lag(business_date) OVER (ORDER BY business_date))::INTEGER AS days_since_previous
FROM ledger GROUP BY business_date
