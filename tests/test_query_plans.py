"""Query plan tests for column pruning, filter pushdown, join strategies, Python UDF evaluation and top-N queries."""

import re

import pytest
from pyspark.sql import DataFrame

from claimflow.operators import conflicts
from claimflow.operators.narrowing import prefilter_by_key_hash
from claimflow.operators.transactions import transactions_of
from claimflow.plans import audits, ledger, matching, quality, reports, steps
from claimflow.plans.sql import render_statement
from claimflow.schemas import CLAIMS, CONTRACT_KEY
from claimflow.sources.parquet import materialize
from claimflow.sources.tables import read_tables
from tests.helpers import (
    assert_same_rows,
    claim,
    contract,
    run_sql,
    settings,
    write_inputs,
)


@pytest.fixture(scope="module")
def data(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture
def explain(capsys):
    def get_formatted_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def parse_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def parse_scanned_columns(plan: str) -> list[list[str]]:
    return sorted(
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    )


@pytest.mark.parametrize(
    ("threshold", "join", "shuffles"),
    [("10m", "BroadcastHashJoin", 0), ("-1", "SortMergeJoin", 2)],
)
def test_transactions_use_one_join_and_one_python_udf(
    spark, data, explain, threshold, join, shuffles
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        plan = explain(
            transactions_of(*read_tables(spark, data, "claims", "contracts"))
        )
    operators = parse_operators(plan)
    assert [op for op in operators if "Join" in op or "Python" in op] == [
        join,
        "ArrowEvalPython",
    ]
    assert operators.count("Exchange") == shuffles
    assert ["source_system", "contract_id"] in parse_scanned_columns(plan)


def test_salting_adds_no_shuffle_and_preserves_column_pruning(
    spark, data_root, explain
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = explain(
            transactions_of(
                *read_tables(spark, f"{data_root}/sf0.1", "claims", "contracts")
            )
        )
    assert "_salt" in plan and parse_operators(plan).count("Exchange") == 2
    assert parse_scanned_columns(plan) == [
        [name for name in CLAIMS.names if name != "source_system"],
        CONTRACT_KEY,
    ]


@pytest.mark.parametrize(
    "job",
    [
        ledger.audit_ledger_digests,
        ledger.dedupe_against_ledger,
        ledger.incremental_load,
    ],
)
def test_job_computes_each_digest_once(spark, data, explain, monkeypatch, job):
    plans = []
    monkeypatch.setattr(
        conflicts,
        "materialize",
        lambda df: plans.append(explain(df)) or materialize(df),
    )
    plans.append(explain(job(spark, data)))
    assert parse_operators("\n".join(plans)).count("ArrowEvalPython") == 1


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_key_hash_prefilter_prunes_ledger_without_shuffle(
    spark, data_root, explain, threshold
):
    (ledger_df,) = read_tables(spark, f"{data_root}/sf0.1", "ledger")
    keys_df = materialize(
        ledger_df.filter("nse_id <> ''")
        .select(conflicts.key_hash().alias("key_hash"))
        .limit(10)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        candidates_df = prefilter_by_key_hash(ledger_df, conflicts.key_hash(), keys_df)
        assert "Exchange" not in parse_operators(explain(candidates_df))
        found_hashes = {
            row.key_hash
            for row in candidates_df.select(
                conflicts.key_hash().alias("key_hash")
            ).collect()
        }
    assert {row.key_hash for row in keys_df.collect()} <= found_hashes and len(
        found_hashes
    ) < ledger_df.count() / 500


@pytest.mark.parametrize(
    ("job", "most"),
    [
        (steps.append_batch, 7),
        (ledger.dedupe_against_ledger, 3),
        (ledger.incremental_load, 25),
    ],
)
def test_recurring_job_stays_within_spark_job_limit(spark, data, job, most):
    sc = spark.sparkContext
    read_tables(spark, data, "claims", "claim_batches", "contracts", "ledger")
    sc.setLocalProperty("spark.jobGroup.id", job.__name__)
    try:
        job(spark, data).write.format("noop").mode("overwrite").save()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup(job.__name__)) <= most


def test_aggregation_runs_before_join(spark, data, explain):
    operators = parse_operators(explain(audits.orphaned_transactions(spark, data)))
    assert operators[: operators.index("Exchange")].count("HashAggregate") == 1
    assert "HashAggregate" not in operators[operators.index("BroadcastHashJoin") :]


def test_join_coverage_reads_only_join_keys(spark, data, explain):
    assert parse_scanned_columns(
        explain(matching.check_join_coverage(spark, data))
    ) == [
        ["contract_id"],
        ["contract_source_system", "contract_id"],
        ["source_system", "contract_id"],
    ]


@pytest.mark.parametrize(
    ("broken", "known", "join"),
    [
        (2000, 4000, "SortMergeJoin"),
        (4000, 1000, "SortMergeJoin"),
        (20, 4000, "BroadcastHashJoin"),
    ],
)
def test_masked_ids_are_broadcast_only_if_masks_fit_threshold(
    spark, tmp_path, capsys, broken, known, join
):
    """Both input tables fit the broadcast threshold, but 1,000 IDs expanded to 12 masks each exceed it."""
    data_dir = write_inputs(
        tmp_path,
        claims=[claim(contract_id=10**11 + 74 * n + 1) for n in range(broken)],
        contracts=[contract(10**11 + 74 * n) for n in range(known)],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        suggestions_df = matching.relink_unmatched_claims(spark, data_dir)
        assert_same_rows(
            suggestions_df,
            run_sql(data_dir, render_statement("relink_unmatched_claims")),
        )
        suggestions_df.explain()
    assert set(re.findall(r"(\w+Join) \[mask#", capsys.readouterr().out)) == {join}


def test_null_filter_is_pushed_down(spark, data, explain):
    assert "PushedFilters: [IsNull(nse_id)]" in explain(steps.filter_null(spark, data))


def test_profiling_scans_each_table_once(spark, data, explain):
    assert (
        parse_operators(explain(quality.profile_columns(spark, data))).count("Scan")
        == 3
    )


@pytest.mark.parametrize(
    "job",
    [
        reports.preview_transactions,
        reports.top_contracts_per_year,
        reports.audit_sample,
    ],
)
def test_top_n_applies_partial_window_limit_before_shuffle(spark, data, explain, job):
    assert re.search(r"row_number\(\), \d+, Partial", explain(job(spark, data)))
