WITH {counted_claims}
SELECT * EXCLUDE (matches, id_matches), CASE
    WHEN contract_id IS NULL OR contract_source_system IS NULL THEN 'null_key'
    WHEN EXISTS (
        SELECT 1 FROM contracts AS contract WHERE contract.contract_id = claim.contract_id
        AND translate(trim(contract.source_system, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
          = translate(trim(claim.contract_source_system, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
        THEN 'system_spelling'
    WHEN id_matches > 0 THEN 'other_system' ELSE 'no_contract' END AS reason
FROM counted_claims AS claim WHERE matches = 0
