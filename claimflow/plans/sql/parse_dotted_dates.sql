WITH {typed_claims}
SELECT line_id, f.date_of_loss AS text, t.date_of_loss FROM claim_feed AS f JOIN typed_claims AS t USING (line_id)
