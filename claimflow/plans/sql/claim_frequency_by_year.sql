WITH covers AS (
    SELECT source_system, contract_id, min(insured_period_from) AS starts, max(insured_period_to) AS ends
    FROM contracts WHERE source_system IS NOT NULL AND contract_id IS NOT NULL GROUP BY ALL HAVING starts <= ends
),
cover_years AS (
    SELECT source_system, contract_id, cover_year::INTEGER AS cover_year,
           greatest(starts, make_date(cover_year, 1, 1)) AS first_day, least(ends, make_date(cover_year, 12, 31)) AS last_day
    FROM covers JOIN range(2015, 2025) AS years(cover_year) ON cover_year BETWEEN year(starts) AND year(ends)
),
counted AS (
    SELECT *, (SELECT count(*) FROM claims AS claim WHERE {matches} AND date_of_loss BETWEEN first_day AND last_day) AS losses
    FROM cover_years AS contract
)
SELECT source_system, cover_year, count(*) AS contracts_in_force, sum(last_day - first_day + 1)::BIGINT AS exposure_days,
       sum(losses)::BIGINT AS claim_rows, 365 * claim_rows / exposure_days AS frequency
FROM counted GROUP BY source_system, cover_year
