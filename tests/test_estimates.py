"""Samples and sketches match the exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from claimflow.operators import sketches
from claimflow.operators.sampling import stratified_sample
from claimflow.plans import estimates, reports
from claimflow.plans.sql import render_statement
from claimflow.schemas import (
    CLAIM_CONTRACT_KEY,
    CLAIM_KEY,
    LEDGER,
    MONEY,
    TRANSACTION_CLASS,
)
from claimflow.sources.tables import read_table
from tests.awkward_tables import generate_edge_case_tables
from tests.helpers import (
    assert_same_rows,
    claim,
    make_df,
    records,
    run_sql,
    transaction,
    values,
    write_inputs,
)


@pytest.fixture(scope="module", params=["realistic", "awkward", "empty"])
def data(request, data_root, tmp_path_factory) -> str:
    if request.param == "realistic":
        return f"{data_root}/sf0.1"
    tables = generate_edge_case_tables(seed=1) if request.param == "awkward" else {}
    return write_inputs(tmp_path_factory.mktemp("data"), **tables)


def query_tuples(data_dir: str, sql: str) -> list[tuple]:
    return list(zip(*run_sql(data_dir, sql).to_pydict().values()))


def assert_quantiles_are_close(
    quantiles_df, amounts_by_class: dict[tuple, list]
) -> None:
    actual = records(quantiles_df)
    assert len(actual) == len(amounts_by_class) * len(sketches.PERCENTILES)
    for row in actual:
        amounts = sorted(
            amounts_by_class[row["transaction_type"], row["transaction_direction"]]
        )
        min_rank = bisect_left(amounts, row["quantile_value"])
        max_rank = bisect_right(amounts, row["quantile_value"])
        quantile = row["percentile"] / 100
        count = len(amounts)
        assert row["row_count"] == count and max_rank > min_rank
        assert (
            max_rank >= (quantile - 0.002) * count - 1
            and min_rank <= (quantile + 0.002) * count + 1
        )


def assert_heavy_hitters_found(heavy_hitters_df, exact_counts: Counter) -> None:
    total_rows = exact_counts.total()
    actual = {
        (row["contract_source_system"], row["contract_id"]): row
        for row in records(heavy_hitters_df)
    }
    assert {
        key for key, count in exact_counts.items() if count >= total_rows / 1000
    } <= actual.keys()
    for key, row in actual.items():
        assert (
            row["total_rows"] == total_rows and exact_counts[key] >= total_rows / 2000
        )
        assert abs(row["estimated_rows"] - exact_counts[key]) <= total_rows / 2000


def test_distinct_keys(spark, data):
    expected = {
        (bool(is_total), system): counts
        for is_total, system, *counts in query_tuples(
            data,
            f"""SELECT grouping(contract_source_system) AS is_total, contract_source_system, count(*) AS all_rows,
                       count(DISTINCT ({", ".join(CLAIM_KEY)})) AS claims,
                       count(DISTINCT ({", ".join(CLAIM_CONTRACT_KEY)})) AS contracts
                FROM claims GROUP BY ROLLUP (contract_source_system)""",
        )
    }
    actual = records(estimates.approx_distinct_keys(spark, data))
    assert len(actual) == len(expected)
    for row in actual:
        claim_rows, *distinct_counts = expected[
            row["is_total"], row["contract_source_system"]
        ]
        assert row["claim_rows"] == claim_rows
        assert [row["claim_keys"], row["contract_keys"]] == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_keys_differing_only_in_null_position_are_distinct(spark):
    claims = [claim(f"X{n}", source_system=None) for n in range(50)]
    claims += [claim(None, source_system=f"X{n}") for n in range(50)]
    assert values(
        sketches.estimate_distinct_keys(make_df(spark, "claims", claims)), "claim_keys"
    ) == [100, 100]


def test_value_quantiles(spark, data):
    amounts_by_class = defaultdict(list)
    for *class_key, amount in query_tuples(
        data, f"SELECT {', '.join(TRANSACTION_CLASS)}, conformed_value FROM ledger"
    ):
        if amount is not None:
            amounts_by_class[tuple(class_key)].append(amount)
    assert_quantiles_are_close(
        estimates.approx_value_quantiles(spark, data), amounts_by_class
    )


def test_value_quantiles_when_many_full_sketches_merge(spark):
    ledger = spark.range(0, 400_000, numPartitions=16).select(
        lit("a").alias("transaction_type"),
        lit("b").alias("transaction_direction"),
        col("id").cast(MONEY).alias("conformed_value"),
    )
    assert_quantiles_are_close(
        sketches.estimate_value_quantiles(ledger), {("a", "b"): range(400_000)}
    )


def test_heavy_hitter_contracts(spark, data):
    contract_keys = query_tuples(
        data, f"SELECT {', '.join(CLAIM_CONTRACT_KEY)} FROM claims"
    )
    assert_heavy_hitters_found(
        estimates.approx_busiest_contracts(spark, data),
        Counter(key for key in contract_keys if None not in key),
    )


@pytest.mark.parametrize("order", ["contract_id", "shuffled"])
def test_heavy_hitter_contracts_when_cardinality_exceeds_sketch_capacity(spark, order):
    row_id = col("id")
    contract_id = (
        when(row_id < 60_000, row_id % 100)
        .when(row_id < 120_000, 100 + row_id % 201)
        .otherwise(row_id)
    )
    claims = spark.range(600_000).select(
        lit("POL A").alias("contract_source_system"),
        contract_id.alias("contract_id"),
        F.hash(row_id).alias("shuffled"),
    )
    exact_counts = Counter(
        ("POL A", value) for value in claims.toArrow()["contract_id"].to_pylist()
    )
    assert_heavy_hitters_found(
        sketches.find_heavy_hitter_contracts(claims.orderBy(order), 1000), exact_counts
    )


def test_ledger_screen_has_no_false_negatives_and_summary_is_reusable(
    spark, data, tmp_path
):
    result_df = estimates.approx_ledger_screen(spark, data, str(tmp_path))
    new_keys = set(
        query_tuples(
            data,
            f"SELECT contract_id, nse_id FROM ({render_statement('dedupe_against_ledger')})",
        )
    )
    rows = values(result_df, "contract_id", "nse_id", "maybe_stored")
    keyed_claims = run_sql(
        data,
        "SELECT 1 FROM claim_batches WHERE contract_id IS NOT NULL AND claim_id IS NOT NULL",
    )
    assert len(rows) == keyed_claims.num_rows

    definitely_new = {
        (contract_id, digest)
        for contract_id, digest, maybe_stored in rows
        if maybe_stored is False
    }
    assert (
        definitely_new <= new_keys
        and len(new_keys - definitely_new) <= 0.02 * len(new_keys) + 5
    )
    assert_same_rows(
        estimates.approx_ledger_screen(
            spark, data, summary_dir=str(tmp_path / "key_summary")
        ),
        result_df,
    )


def test_audit_sample_is_representative_in_every_stratum(spark, data):
    def group_by_stratum(rows: list[dict]) -> dict[tuple, list[tuple]]:
        strata = defaultdict(list)
        for row in rows:
            strata[row["transaction_type"], row["transaction_direction"]].append(
                tuple(row[name] for name in LEDGER.names)
            )
        return strata

    sample = records(reports.audit_sample(spark, data))
    strata = group_by_stratum(records(read_table(spark, data, "ledger")))
    sampled = group_by_stratum(sample)
    for stratum, rows in strata.items():
        assert len(sampled[stratum]) == min(200, len(rows)) and Counter(
            sampled[stratum]
        ) <= Counter(rows)
        for batch_no in {row[-1] for row in rows}:
            fractions = [
                sum(row[-1] <= batch_no for row in group) / len(group)
                for group in (rows, sampled[stratum])
            ]
            assert fractions[0] == pytest.approx(fractions[1], abs=0.2)
    for row in sample:
        stratum_size = len(
            strata[row["transaction_type"], row["transaction_direction"]]
        )
        assert (row["stratum_rows"], row["weight"]) == (
            stratum_size,
            stratum_size / min(200, stratum_size),
        )


def test_sampling_treats_duplicates_separately_and_is_deterministic_per_seed(spark):
    rows = [transaction("copy")] * 1000 + [transaction(f"own {n}") for n in range(2000)]

    def sample_ids(ledger: list[dict], seed: int) -> list[str]:
        return values(
            stratified_sample(
                make_df(spark, LEDGER, ledger), TRANSACTION_CLASS, 300, seed
            ),
            "nse_id",
        )

    assert (
        sample_ids(rows, seed=0)
        == sample_ids(rows[::-1], seed=0)
        != sample_ids(rows, seed=1)
    )
    assert sum(
        sample_ids(rows, seed).count("copy") for seed in range(3)
    ) == pytest.approx(300, abs=50)


def test_distinct_estimates_ignore_duplicates_and_row_order(spark, data_root):
    claims = read_table(spark, f"{data_root}/sf0.1", "claims")
    duplicated = claims.union(claims).repartition(13).sortWithinPartitions("amount")
    expected, actual = (
        records(sketches.estimate_distinct_keys(df).drop("claim_rows"))
        for df in (claims, duplicated)
    )
    assert expected == actual
