CASE left(claim_id, 2) WHEN 'CL' THEN 'COINSURANCE' WHEN 'RX' THEN 'REINSURANCE' ELSE 'UNKNOWN' END
