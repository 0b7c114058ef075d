counted_claims AS (
    SELECT *, (SELECT count(*) FROM contracts AS contract WHERE {matches}) AS matches,
           (SELECT count(*) FROM contracts AS contract WHERE contract.contract_id = claim.contract_id) AS id_matches
    FROM claims AS claim
)
