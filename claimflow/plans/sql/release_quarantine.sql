-- Without the run's time.
WITH RECURSIVE {decided},
latest AS (
    SELECT arrival_id, decision FROM quarantine_decisions
    QUALIFY row_number() OVER (PARTITION BY arrival_id ORDER BY decided_at DESC, decision_id DESC) = 1
),
judged AS (
    SELECT d.* EXCLUDE (outcome), d.outcome AS reason, CASE
        WHEN decision = 'reject' THEN 'rejected'
        WHEN decision IS DISTINCT FROM 'accept' THEN 'pending'
        WHEN nse_id IS NULL THEN 'no_key'
        WHEN row_number() OVER (PARTITION BY contract_id, nse_id, decision ORDER BY batch_no DESC, arrival_id DESC) > 1
            THEN 'superseded'
        WHEN EXISTS (SELECT 1 FROM stored AS s WHERE s.contract_id = d.contract_id AND s.nse_id = d.nse_id
                     AND s.payload IS NOT DISTINCT FROM d.payload) THEN 'duplicate'
        ELSE 'released' END AS outcome
    FROM decided AS d LEFT JOIN latest USING (arrival_id)
    WHERE d.outcome IN ('null_key', 'conflict_with_ledger', 'conflict_in_batch')
),
appended AS (
    SELECT arrival_id, {transaction_columns},
           (SELECT max(batch_no) + 1 FROM (SELECT batch_no FROM ledger UNION ALL SELECT batch_no FROM claim_batches))
               AS batch_no
    FROM judged WHERE outcome = 'released'
)
SELECT * FROM (SELECT arrival_id, reason, outcome FROM judged) LEFT JOIN appended USING (arrival_id)
