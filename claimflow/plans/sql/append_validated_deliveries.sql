-- Without the run's time.
WITH RECURSIVE counted AS (
    SELECT *, (SELECT count(*) FROM contracts AS contract WHERE {matches}) AS matches FROM claim_batches AS claim
),
failing AS (
    SELECT c.batch_no, delivery_id FROM counted AS c LEFT JOIN deliveries USING (delivery_id)
    GROUP BY c.batch_no, delivery_id, declared_rows, declared_blank_types
    HAVING count(*) <> declared_rows OR count(*) FILTER (claim_type = '') <> declared_blank_types
        OR count(DISTINCT (source_system, claim_id, contract_source_system, contract_id)) < count(*)
        OR max(matches) > 1 OR bool_or(matches > 0 AND claim_id IS NULL)
),
chosen AS (SELECT * FROM counted ANTI JOIN failing USING (batch_no, delivery_id) WHERE matches > 0),
{mapped}
SELECT delivery_id, batch_no, {transaction_columns} FROM mapped
