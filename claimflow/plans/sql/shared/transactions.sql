WITH RECURSIVE chosen AS (SELECT claim.* FROM claims AS claim JOIN contracts AS contract ON {matches}),
{mapped}
SELECT {transaction_columns} FROM mapped
