import random

from claimflow.operators import components
from claimflow.operators.claim_reviews import find_linked_contract_groups
from claimflow.sources.parquet import materialize
from tests.helpers import claim, make_df, values


def test_long_chains_and_large_stars_converge_in_few_iterations(spark, monkeypatch):
    materialize_calls = []
    monkeypatch.setattr(
        components,
        "materialize",
        lambda df: materialize_calls.append(1) or materialize(df),
    )
    chain = [
        claim(f"CL_{n}", contract_id=n + offset)
        for n in range(1, 500)
        for offset in (0, 1)
    ]
    star = [claim("CL_STAR", contract_id=n) for n in range(1000, 1500)]
    isolated = [
        claim("CL_1", source_system="CLM_B", contract_id=2000),
        claim(None, contract_id=3000),
    ]

    groups_df = find_linked_contract_groups(
        make_df(spark, "claims", chain + star + isolated)
    )
    assert values(groups_df, "contract_id", "group_contract_id", "group_size") == [
        *[(n, 1, 500) for n in range(1, 501)],
        *[(n, 1000, 500) for n in range(1000, 1500)],
        (2000, 2000, 1),
    ]
    assert len(materialize_calls) < 30


def test_groups_match_reference_connected_components(spark):
    rng = random.Random(1)
    claims = [
        claim(
            f"CL_{rng.randrange(260)}",
            contract_id=rng.randrange(-60, 60),
            contract_source_system=rng.choice("Ab"),
        )
        for _ in range(300)
    ]
    group_by_contract = {
        (row["contract_id"], row["contract_source_system"]): set() for row in claims
    }
    for claim_id in {row["claim_id"] for row in claims}:
        linked = {
            (row["contract_id"], row["contract_source_system"])
            for row in claims
            if row["claim_id"] == claim_id
        }
        merged = linked.union(*(group_by_contract[member] for member in linked))
        group_by_contract.update(dict.fromkeys(merged, merged))

    groups_df = find_linked_contract_groups(make_df(spark, "claims", claims))
    actual = values(
        groups_df,
        "contract_id",
        "contract_source_system",
        "group_contract_id",
        "group_system",
        "group_size",
    )
    assert actual == sorted(
        (*member, *min(group), len(group))
        for member, group in group_by_contract.items()
    )
