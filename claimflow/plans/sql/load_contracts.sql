WITH {typed_contracts}
SELECT * FROM typed_contracts
