WITH {typed_claims}
SELECT line_id, f.creation_date AS text, t.creation_date FROM claim_feed AS f JOIN typed_claims AS t USING (line_id)
