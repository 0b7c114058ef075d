WITH {typed_contracts}, {typed_claims},
observations AS (
    SELECT 'contract_feed', 'parses', 'creation_date', count(*), 0 FROM typed_contracts WHERE contains(bad_columns, 'creation_date')
    UNION ALL
    SELECT 'claim_feed', 'parses', 'creation_date', count(*), 0 FROM typed_claims WHERE contains(bad_columns, 'creation_date')
)
{verdicts}
