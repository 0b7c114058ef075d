SELECT claim_id, {transaction_direction} AS transaction_direction FROM claims
