WITH lags AS (
    SELECT source_system, year(timezone('UTC', creation_date))::INTEGER AS creation_year,
           (timezone('UTC', creation_date)::DATE - date_of_loss)::INTEGER AS days
    FROM claims WHERE days IS NOT NULL
)
SELECT source_system, creation_year, count(*) AS claim_rows, count(*) FILTER (days < 0) AS negative_lags,
       list_sort(list(days))[(50 * count(*) + 99) // 100] AS lag_p50,
       list_sort(list(days))[(90 * count(*) + 99) // 100] AS lag_p90,
       list_sort(list(days))[(99 * count(*) + 99) // 100] AS lag_p99, max(days) AS lag_max
FROM lags GROUP BY source_system, creation_year
