WITH gaps AS (
    SELECT *, date_of_loss - lag(date_of_loss) OVER (
        PARTITION BY contract_source_system, contract_id, amount ORDER BY date_of_loss) AS gap
    FROM claims
    WHERE claim_id IS NOT NULL AND contract_source_system IS NOT NULL AND contract_id IS NOT NULL
      AND date_of_loss IS NOT NULL AND amount > 0
),
clustered AS (
    SELECT *, count(*) FILTER (gap > 3) OVER (
        PARTITION BY contract_source_system, contract_id, amount ORDER BY date_of_loss) AS cluster
    FROM gaps
)
SELECT contract_source_system, contract_id, amount, min(date_of_loss) AS first_loss, max(date_of_loss) AS last_loss,
       count(DISTINCT claim_id) AS claim_ids, count(*) AS claim_rows, min(claim_id) AS first_claim_id
FROM clustered GROUP BY contract_source_system, contract_id, amount, cluster HAVING claim_ids > 1
