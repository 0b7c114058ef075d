SELECT *,
       concat_ws(',', if(source_system IS NULL, 'source_system', NULL), if(claim_id IS NULL, 'claim_id', NULL),
                 if(contract_source_system IS NULL, 'contract_source_system', NULL), if(contract_id IS NULL, 'contract_id', NULL),
                 if(claim_type IS NULL, 'claim_type', NULL), if(date_of_loss IS NULL, 'date_of_loss', NULL),
                 if(amount IS NULL, 'amount', NULL), if(creation_date IS NULL, 'creation_date', NULL)) AS null_columns,
       concat_ws(',', if(source_system = '', 'source_system', NULL), if(claim_id = '', 'claim_id', NULL),
                 if(contract_source_system = '', 'contract_source_system', NULL),
                 if(claim_type = '', 'claim_type', NULL)) AS blank_columns
FROM claims WHERE null_columns <> '' OR blank_columns <> ''
