WITH RECURSIVE chosen AS (SELECT * FROM claims WHERE claim_id IS NOT NULL),
{mapped}
SELECT claim_id, regexp_extract(claim_id, '^[A-Z_]*') AS prefix, stem, source_system_id AS claim_number, nse_id,
       count(*) AS claim_rows, count(*) OVER (PARTITION BY stem) AS ids_with_key
FROM mapped GROUP BY claim_id, stem, source_system_id, nse_id
