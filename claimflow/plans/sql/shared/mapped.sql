-- mapped: every row of chosen, which holds claims, with its stem and its transaction columns.
stemmed AS (SELECT *, regexp_replace(claim_id, '^[A-Z_]+', '') AS stem FROM chosen),
texts AS (SELECT stem AS text FROM stemmed),
{digests},
mapped AS MATERIALIZED (
    SELECT stemmed.* EXCLUDE (contract_source_system, creation_date),
           stemmed.contract_source_system AS policy_system,
           'Europe 3' AS contract_source_system,
           contract_id AS contract_source_system_id,
           CASE WHEN regexp_full_match(stem, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(stem AS INTEGER) END AS source_system_id,
           {transaction_type} AS transaction_type,
           {transaction_direction} AS transaction_direction,
           amount AS conformed_value,
           date_of_loss AS business_date,
           timezone('UTC', date_trunc('second', timezone('UTC', stemmed.creation_date))) AS creation_date,
           digest AS nse_id
    FROM stemmed LEFT JOIN digests ON text = stem
)
