WITH {typed_contracts}
SELECT line_id, f.creation_date AS text, t.creation_date FROM contract_feed AS f JOIN typed_contracts AS t USING (line_id)
