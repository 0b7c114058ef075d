WITH {typed_claims}
SELECT line_id, f.amount AS text, t.amount FROM claim_feed AS f JOIN typed_claims AS t USING (line_id)
