WITH RECURSIVE {ledger_digests},
judged AS (
    SELECT *, CASE
        WHEN nse_id <> '' THEN 'not_needed'
        WHEN source_system_id IS NULL THEN 'no_number'
        WHEN count(*) OVER (PARTITION BY contract_source_system, contract_source_system_id,
                                         coalesce(nullif(nse_id, ''), digest)) > 1 THEN 'collision'
        ELSE 'filled' END AS repair
    FROM recomputed
)
SELECT * EXCLUDE (digest) REPLACE (if(repair = 'filled', digest, nse_id) AS nse_id) FROM judged
