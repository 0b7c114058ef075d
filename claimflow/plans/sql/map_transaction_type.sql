SELECT claim_id, claim_type, {transaction_type} AS transaction_type FROM claims
