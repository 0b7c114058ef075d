WITH RECURSIVE chosen AS (SELECT * FROM claims),
{mapped}
SELECT claim_id, nse_id FROM mapped
