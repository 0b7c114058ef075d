WITH {keyed_arrivals}
SELECT * EXCLUDE (arrival_id, batch_no, delivery_id, received_at), batch_no, arrival_id, count(*) OVER claim AS arrivals
FROM keyed_arrivals WINDOW claim AS (PARTITION BY source_system, claim_id, contract_source_system, contract_id)
QUALIFY row_number() OVER (claim ORDER BY batch_no DESC, arrival_id DESC) = 1
