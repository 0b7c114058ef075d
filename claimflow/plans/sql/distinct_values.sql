SELECT DISTINCT creation_date FROM ledger
