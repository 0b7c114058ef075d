claim.contract_id = contract.contract_id AND claim.contract_source_system = contract.source_system
