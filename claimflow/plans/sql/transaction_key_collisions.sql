WITH RECURSIVE chosen AS (SELECT * FROM claims AS claim SEMI JOIN contracts AS contract ON {matches} WHERE claim_id IS NOT NULL),
{mapped}
SELECT contract_id, nse_id, count(DISTINCT (source_system, claim_id, policy_system)) AS claim_count, count(*) AS claim_rows,
       min(claim_id) AS first_claim_id, max(claim_id) AS last_claim_id, coalesce(sum(amount), 0)::DECIMAL(26, 5) AS total_amount
FROM mapped GROUP BY ALL HAVING claim_count > 1
