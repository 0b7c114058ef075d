WITH RECURSIVE {decided}
SELECT arrival_id, batch_no, claim_id, contract_id, amount, nse_id, outcome AS reason
FROM decided WHERE outcome IN ('null_key', 'conflict_with_ledger', 'conflict_in_batch')
