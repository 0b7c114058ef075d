WITH {developed},
cells AS (
    SELECT loss_year, unnest(range((SELECT max(entry_year) FROM developed) - loss_year + 1))::INTEGER AS development_year
    FROM (SELECT DISTINCT loss_year FROM developed)
)
SELECT loss_year, development_year,
       count(*) FILTER (entry_year = loss_year + development_year) AS claim_rows,
       coalesce(sum(amount) FILTER (entry_year = loss_year + development_year), 0)::DECIMAL(26, 5) AS new_amount,
       count(*) FILTER (entry_year <= loss_year + development_year) AS cumulative_rows,
       coalesce(sum(amount) FILTER (entry_year <= loss_year + development_year), 0)::DECIMAL(26, 5) AS cumulative_amount
FROM cells JOIN developed USING (loss_year) GROUP BY ALL
