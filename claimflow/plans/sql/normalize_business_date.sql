SELECT claim_id, date_of_loss, date_of_loss AS business_date FROM claims
