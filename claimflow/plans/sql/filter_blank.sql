SELECT * FROM claims WHERE claim_type = ''
