WITH {keyed_arrivals},
steps AS (
    SELECT *, coalesce(amount, 0)::DECIMAL(16, 5) AS new_amount, lag(coalesce(amount, 0)) OVER (
        PARTITION BY source_system, claim_id, contract_source_system, contract_id ORDER BY batch_no, arrival_id) AS before
    FROM keyed_arrivals
)
SELECT arrival_id, batch_no, source_system, claim_id, contract_source_system, contract_id,
       if(before IS NULL, 'opening', 'adjustment') AS entry,
       (row_number() OVER (PARTITION BY source_system, claim_id, contract_source_system, contract_id
                           ORDER BY batch_no, arrival_id))::INTEGER AS entry_no,
       new_amount, (new_amount - coalesce(before, 0))::DECIMAL(17, 5) AS booked_amount
FROM steps WHERE before IS DISTINCT FROM new_amount
