WITH RECURSIVE {ledger_digests}
SELECT batch_no, contract_source_system_id, source_system_id, nse_id, digest AS expected_nse_id,
       CASE WHEN coalesce(nse_id, '') = '' THEN 'missing' WHEN source_system_id IS NULL THEN 'no_number'
            WHEN lower(nse_id) = digest THEN 'wrong_case' ELSE 'differs' END AS finding
FROM recomputed WHERE (nse_id = digest) IS NOT TRUE
