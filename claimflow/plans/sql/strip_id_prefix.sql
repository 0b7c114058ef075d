SELECT claim_id, ltrim(claim_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ_') AS stem FROM claims
