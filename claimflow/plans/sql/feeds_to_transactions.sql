-- Without the run's time.
WITH RECURSIVE {typed_contracts}, {typed_claims},
chosen AS (
    SELECT claim.*, contract.line_id AS contract_line_id
    FROM typed_claims AS claim JOIN typed_contracts AS contract ON {matches}
    WHERE claim.bad_columns = '' AND contract.bad_columns = ''
),
{mapped}
SELECT line_id AS claim_line_id, contract_line_id, {transaction_columns} FROM mapped
