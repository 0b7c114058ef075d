WITH {developed},
recent AS (
    SELECT *, max(entry_year) OVER () - loss_year AS age FROM developed WHERE amount IS NOT NULL QUALIFY age <= 9
),
factors AS (
    SELECT k, coalesce(sum(amount) FILTER (entry_year <= loss_year + k + 1)::DOUBLE
                       / nullif(sum(amount) FILTER (entry_year <= loss_year + k), 0)::DOUBLE, 1) AS factor
    FROM range(9) AS steps(k) JOIN recent ON age > k GROUP BY k
),
years AS (
    SELECT loss_year, sum(amount)::DECIMAL(26, 5) AS reported_amount,
           coalesce((SELECT product(factor) FROM factors WHERE k >= age), 1) AS development_factor
    FROM recent GROUP BY loss_year, age
)
SELECT *, reported_amount::DOUBLE * development_factor AS ultimate_amount, ultimate_amount - reported_amount::DOUBLE AS reserve
FROM years
