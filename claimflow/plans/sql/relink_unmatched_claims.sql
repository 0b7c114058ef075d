WITH broken AS (
    SELECT contract_source_system, contract_id, count(*) AS claim_rows
    FROM claims AS claim ANTI JOIN contracts AS contract ON {matches}
    WHERE contract_source_system IS NOT NULL AND contract_id IS NOT NULL GROUP BY ALL
),
known AS (SELECT DISTINCT source_system, contract_id AS candidate FROM contracts)
SELECT contract_source_system, contract_id, claim_rows, count(candidate) AS candidates,
       CASE WHEN count(candidate) = 1 THEN min(candidate) END AS suggested_contract_id
FROM broken LEFT JOIN known ON source_system = contract_source_system AND (contract_id < 0) = (candidate < 0)
    AND CASE WHEN length(contract_id::TEXT) = length(candidate::TEXT) THEN hamming(contract_id::TEXT, candidate::TEXT) = 1 END
GROUP BY contract_source_system, contract_id, claim_rows
