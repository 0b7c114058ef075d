SELECT arrival_id, change_id, claim_id, claim.contract_id, contract_type,
       (epoch_us(contract.received_at) - epoch_us(claim.received_at)) // 1000000 AS wait_seconds
FROM claim_batches AS claim JOIN contract_batches AS contract ON {matches}
WHERE epoch_us(contract.received_at) - epoch_us(claim.received_at) BETWEEN 0 AND 336 * 3600 * 1000000::BIGINT
