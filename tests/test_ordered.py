"""Scans over ordered groups return the same result with and without slicing."""

import random

import pytest
from pyspark.sql.functions import col, when

from claimflow.operators import history
from claimflow.operators.ordered import (
    NextValue,
    OrderedGroups,
    PreviousValue,
    RunningTotal,
)
from claimflow.schemas import LONG, TEXT, table
from tests.awkward_tables import generate_edge_case_tables
from tests.helpers import assert_same_rows, make_df, records


@pytest.mark.parametrize("sliced", [False, True])
def test_scans_match_reference_implementation(spark, sliced):
    choice = random.Random(0).choice
    # Keep values sparse so that forward and backward fills must propagate across all-null slices.
    rows = [
        {
            "id": index,
            "key": choice(["hot"] * 8 + [None, None, "", f"rare {index}"]),
            "time": choice([None, 1, 1, 1, 2]),
        }
        | {"value": choice([None] * 40 + [3, -5])}
        for index in range(600)
    ]
    expected = []
    for row in rows:
        group = sorted(
            (r for r in rows if r["key"] == row["key"]),
            key=lambda r: (r["time"] or 0, r["id"]),
        )
        preceding = [
            r["value"] for r in group[: group.index(row)] if r["value"] is not None
        ]
        following = [
            r["value"] for r in group[group.index(row) + 1 :] if r["value"] is not None
        ]
        total = sum(preceding) + (row["value"] or 0)
        expected.append(
            row
            | {
                "total": total,
                "previous": next(reversed(preceding), None),
                "next": next(iter(following), None),
            }
        )

    value_col = col("value")
    result_df = OrderedGroups(["key"], ["time", "id"], sliced).scan(
        make_df(spark, table(id=LONG, key=TEXT, time=LONG, value=LONG), rows),
        total=RunningTotal(value_col),
        previous=PreviousValue(value_col),
        next=NextValue(value_col),
    )
    assert records(result_df) == expected


def test_slices_only_when_a_group_exceeds_max_rows(spark):
    skewed_df = spark.range(60_000).select(
        "id", when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("key")
    )
    assert OrderedGroups.of(skewed_df, ["key"], ["id"], max_group_rows=10_000).sliced
    assert not OrderedGroups.of(
        skewed_df, ["key"], ["id"], max_group_rows=40_000
    ).sliced


@pytest.mark.parametrize(
    ("operator", "inputs"),
    [
        (history.adjustment_entries, ["claim_batches"]),
        (history.contract_versions, ["contract_batches"]),
        (
            history.contract_as_of_arrival,
            ["claim_batches", "contract_batches", "contracts"],
        ),
    ],
)
def test_histories_do_not_depend_on_slicing(spark, operator, inputs):
    tables = generate_edge_case_tables(seed=2)
    input_dfs = [make_df(spark, name, tables[name]) for name in inputs]
    assert_same_rows(operator(*input_dfs, max_group_rows=1), operator(*input_dfs))
