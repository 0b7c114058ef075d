WITH {typed_contracts}, {typed_claims},
texts(table_name, column_name, bad_text, line_id, bad_columns) AS (
    SELECT 'contract_feed', unnest(['insured_period_from', 'insured_period_to', 'creation_date']),
           unnest([f.insured_period_from, f.insured_period_to, f.creation_date]), line_id, bad_columns
    FROM contract_feed AS f JOIN typed_contracts USING (line_id)
    UNION ALL
    SELECT 'claim_feed', unnest(['date_of_loss', 'creation_date']), unnest([f.date_of_loss, f.creation_date]), line_id, bad_columns
    FROM claim_feed AS f JOIN typed_claims USING (line_id)
)
SELECT table_name, column_name, bad_text, count(*) AS line_count, min(line_id) AS first_line_id
FROM texts WHERE contains(bad_columns, column_name) GROUP BY ALL
