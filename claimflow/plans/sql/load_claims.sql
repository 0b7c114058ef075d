WITH {typed_claims}
SELECT * FROM typed_claims
