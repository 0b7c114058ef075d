SELECT claim_id, timezone('UTC', date_trunc('second', timezone('UTC', creation_date))) AS creation_date FROM claims
