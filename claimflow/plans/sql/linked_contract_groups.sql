WITH RECURSIVE shares AS (
    SELECT DISTINCT source_system, claim_id, struct_pack(id := contract_id, system := contract_source_system) AS contract
    FROM claims
    WHERE source_system IS NOT NULL AND claim_id IS NOT NULL AND contract_source_system IS NOT NULL AND contract_id IS NOT NULL
),
links AS (SELECT DISTINCT a.contract AS here, b.contract AS there FROM shares AS a JOIN shares AS b USING (source_system, claim_id)),
reach(contract, member) AS (
    SELECT here, there FROM links
    UNION SELECT contract, there FROM reach JOIN links ON here = member
)
SELECT contract.system AS contract_source_system, contract.id AS contract_id,
       min(member).system AS group_system, min(member).id AS group_contract_id, count(*) AS group_size
FROM reach GROUP BY contract
