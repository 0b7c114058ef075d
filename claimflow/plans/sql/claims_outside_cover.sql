SELECT source_system, claim_id, contract_source_system, contract_id, date_of_loss, amount,
       (SELECT min(greatest(0, insured_period_from - date_of_loss, date_of_loss - insured_period_to))
        FROM contracts AS contract WHERE {matches})::INTEGER AS days_outside
FROM claims AS claim WHERE date_of_loss IS NOT NULL AND days_outside > 0
