"""Tests for rerunning jobs against the same output directory with identical or changed input."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from claimflow.plans import ledger, publishing, reports, steps
from claimflow.sources.batches import ChangedBatchError
from claimflow.sources.ledger import CLOSED, KNOWN_CONTRACTS, PARKED, QUARANTINE, Ledger
from claimflow.sources.tables import ColumnTypeError
from tests.helpers import (
    arrivals,
    assert_same_rows,
    claim,
    contract,
    snapshot_files,
    transaction,
    utc,
    values,
    write_inputs,
)

CONFLICTING_CLAIMS = [
    claim("CL_1", 1),
    claim("CL_1", 2),
    claim("CL_2", 3),
    claim(None, 4),
]


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def inputs(tmp_path):
    """Return a factory that writes a new input directory per call. The contracts table defaults to contract 1."""
    return lambda **tables: write_inputs(
        tmp_path / f"in-{len(list(tmp_path.iterdir()))}",
        **{"contracts": [contract()]} | tables,
    )


def test_batch_redelivered_with_new_ids_is_noop(spark, inputs, out):
    ledger.incremental_load(
        spark, inputs(claim_batches=arrivals({1: CONFLICTING_CLAIMS})), out
    )
    before = snapshot_files(out)
    redelivered = [
        row | {"arrival_id": row["arrival_id"] + 50, "delivery_id": 9}
        for row in arrivals({1: CONFLICTING_CLAIMS[::-1]})
    ]
    assert values(
        ledger.incremental_load(spark, inputs(claim_batches=redelivered), out),
        "conformed_value",
    ) == [3]
    assert snapshot_files(out) == before


def test_corrected_batch_clears_its_quarantined_rows(spark, inputs, out):
    assert (
        ledger.quarantine_conflicts(
            spark,
            inputs(
                claim_batches=arrivals(
                    {1: CONFLICTING_CLAIMS, 2: CONFLICTING_CLAIMS[3:]}
                )
            ),
            out,
        ).count()
        == 4
    )
    assert (
        ledger.quarantine_conflicts(
            spark, inputs(claim_batches=arrivals({1: CONFLICTING_CLAIMS[1:3]})), out
        ).count()
        == 0
    )
    assert values(spark.read.parquet(f"{out}/quarantine"), "batch_no") == [2]


def test_incremental_export_preserves_existing_files(spark, inputs, out):
    rows = [transaction(batch_no=batch_no) for batch_no in (1, 2, 2, 3)]
    publishing.export_parquet(spark, inputs(ledger=rows[:3]), out)
    before = snapshot_files(out)
    assert values(
        publishing.export_parquet(spark, inputs(ledger=rows), out), "batch_no"
    ) == [1, 2, 2, 3]
    assert before.items() < snapshot_files(out).items()
    with pytest.raises(ChangedBatchError, match="batch 2"):
        publishing.export_parquet(spark, inputs(ledger=rows[:2]), out)


def test_distinct_extracts_are_appended_as_separate_batches(spark, inputs, out):
    first, second, third = (
        inputs(claims=[claim(amount=amount)], ledger=[transaction()])
        for amount in (1, 2, 3)
    )
    for data_dir in (first, second, first):
        steps.append_batch(spark, data_dir, out)
    assert values(
        steps.append_batch(spark, third, out, batch_no=9), "conformed_value", "batch_no"
    ) == [(1, 2), (2, 3), (3, 9)]
    with pytest.raises(ChangedBatchError):
        steps.append_batch(spark, first, out, batch_no=9)


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_appends_valid_deliveries_and_reports_invalid_ones(
    spark, inputs, out, file_format
):
    def append_deliveries(batch_no: int, claims: dict, **tables):
        data_dir = inputs(claim_batches=arrivals(claims), **tables)
        return publishing.append_validated_deliveries(
            spark, data_dir, out, batch_no, file_format
        )

    append_deliveries(
        7,
        {1: [claim("CL_1", 1), claim("CL_2", 9, contract_id=5)], 2: CONFLICTING_CLAIMS},
    )
    before = snapshot_files(out)
    append_deliveries(7, {1: [claim("CL_1", 1)]})
    with pytest.raises(ChangedBatchError):
        append_deliveries(7, {1: [claim("CL_1", 2)]})
    assert snapshot_files(out) == before

    declared_counts = [{"delivery_id": 4, "declared_rows": 2}]
    result_df = append_deliveries(
        8, {3: [claim("CL_3", None)], 4: [claim("CL_4", 4)]}, deliveries=declared_counts
    )
    assert values(result_df, "batch_no", "delivery_id", "conformed_value") == [
        (7, 1, 1),
        (8, 3, None),
    ]
    assert before.items() < snapshot_files(out).items()
    failed_deliveries = values(
        spark.read.parquet(f"{out}/failed_deliveries"), "delivery_id", "failed_checks"
    )
    assert failed_deliveries == [(2, "primary_key,not_null:nse_id"), (4, "row_count")]


def test_column_type_mismatch_appends_nothing(spark, inputs, out, tmp_path):
    data_dir = inputs(claim_batches=arrivals({1: [claim()]}))
    spark.read.parquet(f"{data_dir}/contracts.parquet").withColumn(
        "contract_id", lit("1")
    ).write.parquet(f"{tmp_path}/other/contracts.parquet")
    with pytest.raises(ColumnTypeError, match="contract_id"):
        publishing.append_validated_deliveries(
            spark, [f"{tmp_path}/other", data_dir], out
        )
    assert not Path(out).exists()


def test_each_maintenance_step_reads_previous_step_output(spark, inputs, out):
    old_date = {"business_date": date(2020, 1, 1)}
    initial_rows = [
        transaction("copied", 1, **old_date),
        transaction("copied", 1, batch_no=2, **old_date),
        transaction(None, 7, source_system_id=7, **old_date),
    ]
    batches = {
        3: [claim("CL_3", 3)],
        4: [
            claim("CL_7", 7, date_of_loss=old_date["business_date"]),
            claim("CL_3", 9),
            claim("CL_4", 4, date_of_loss=date(2020, 1, 1)),
        ],
    }
    data_dir = inputs(ledger=initial_rows, claim_batches=arrivals(batches))
    expected = [
        (1, 1, "archive"),
        (3, 3, "active"),
        (4, 4, "active"),
        (7, 1, "archive"),
    ]
    assert (
        values(
            ledger.maintain_ledger(spark, data_dir, out),
            "conformed_value",
            "batch_no",
            "layer",
        )
        == expected
    )
    assert values(
        spark.read.parquet(f"{out}/monthly_totals").filter("depth = 0"),
        "row_count",
        "total_value",
    ) == [(3, 11)]
    assert values(
        reports.monthly_transaction_totals(spark, [out, data_dir]).filter("depth = 0"),
        "total_value",
    ) == [15]
    assert values(
        Ledger(spark, f"{out}/ledger").read(QUARANTINE), "conformed_value"
    ) == [9]

    before = snapshot_files(out)
    assert (
        values(
            ledger.maintain_ledger(spark, data_dir, out),
            "conformed_value",
            "batch_no",
            "layer",
        )
        == expected
    )
    assert snapshot_files(out) == before
    assert (
        ledger.compact_ledger(spark, data_dir, out).count()
        == publishing.export_csv(spark, data_dir, out).count()
        == 4
    )
    assert (
        values(
            Ledger(spark, f"{out}/ledger").by_layer(),
            "conformed_value",
            "batch_no",
            "layer",
        )
        == expected
    )


def test_maintenance_runs_all_steps_after_incremental_load_and_for_later_cutoff(
    spark, inputs, out
):
    old_date = {"business_date": date(2020, 1, 1)}
    initial_rows = [transaction("copied", 1, **old_date)] * 2 + [
        transaction(None, 7, source_system_id=7)
    ]
    data_dir = inputs(
        ledger=initial_rows,
        claim_batches=arrivals({3: [claim("CL_3", 3)], 4: [claim("CL_4", 4)]}),
    )
    ledger.incremental_load(spark, data_dir, out)

    result_df = ledger.maintain_ledger(spark, data_dir, out).filter(
        "nse_id IS NOT NULL"
    )
    assert values(result_df, "conformed_value", "layer") == [
        (1, "archive"),
        *[(x, "active") for x in (3, 4, 7)],
    ]
    assert values(
        spark.read.parquet(f"{out}/monthly_totals").filter("depth = 0"), "total_value"
    ) == [15]
    assert (
        values(ledger.maintain_ledger(spark, data_dir, out, date(2025, 1, 1)), "layer")
        == ["archive"] * 4
    )


def test_quarantine_release_is_idempotent(spark, inputs, out):
    def make_decisions(*decisions: tuple[int, str]) -> list[dict]:
        return [
            {
                "decision_id": n,
                "arrival_id": arrival_id,
                "decision": decision,
                "decided_at": utc(2025, 3, 1),
            }
            for n, (arrival_id, decision) in enumerate(decisions)
        ]

    claims = arrivals(
        {
            1: [*CONFLICTING_CLAIMS, claim("CL_5", 5), claim("CL_5", 6)],
            2: [claim("CL_5", 5), claim("CL_2", 8)],
        }
    )
    decisions = [
        (1000, "accept"),
        (1001, "reject"),
        (1001, "accept"),
        (1002, "reject"),
        (1003, "accept"),
        (1004, "accept"),
        (1005, "reject"),
    ]
    data_dir = inputs(
        claim_batches=claims,
        quarantine_decisions=make_decisions(*decisions, (2001, "Accept")),
    )
    result_df = ledger.release_quarantine(spark, data_dir, out)
    outcomes = ["superseded", "released", "no_key", "duplicate", "rejected", "pending"]
    assert values(result_df, "arrival_id", "outcome") == list(
        zip([1000, 1001, 1003, 1004, 1005, 2001], outcomes)
    )
    assert values(
        result_df.dropna(subset="batch_no"), "conformed_value", "batch_no"
    ) == [(2, 3)]

    before = snapshot_files(out)
    assert_same_rows(ledger.release_quarantine(spark, data_dir, out), result_df)
    assert snapshot_files(out) == before

    updated_data_dir = inputs(
        quarantine_decisions=make_decisions(*decisions, (2001, "accept"))
    )
    ledger.release_quarantine(spark, updated_data_dir, out, load_first=False)
    ledger_store = Ledger(spark, f"{out}/ledger")
    assert values(ledger_store.transactions(), "conformed_value", "batch_no") == [
        (2, 3),
        (3, 1),
        (5, 2),
        (8, 4),
    ]
    assert (
        values(ledger_store.read(QUARANTINE), "arrival_id") == [1003]
        and ledger_store.read(CLOSED).count() == 5
    )


def test_unmatched_claims_load_when_contract_arrives_in_later_run(spark, inputs, out):
    pending = claim("CL_2", 2, contract_id=2)
    claims = arrivals(
        {
            1: [claim("CL_1", 1), pending, claim("CL_9", 9, contract_id=9)],
            3: [pending, claim("CL_3", 3, contract_id=2)],
        }
    )
    changes = [
        contract(2) | {"change_id": 1, "batch_no": 3},
        contract(1, contract_type="Pool") | {"change_id": 2, "batch_no": 2},
    ]
    expected = [(1, 1, 1), (2, 3, 1), (3, 3, 3)]
    ledger.load_contract_and_claim_batches(spark, inputs(claim_batches=claims[:3]), out)
    result_df = ledger.load_contract_and_claim_batches(
        spark,
        inputs(claim_batches=claims[3:], contract_batches=changes, contracts=[]),
        out,
    )
    assert (
        values(result_df, "conformed_value", "batch_no", "arrived_batch_no") == expected
    )
    ledger_store = Ledger(spark, f"{out}/ledger")
    assert values(ledger_store.read(PARKED), "claim_id") == ["CL_9"]
    assert values(
        ledger_store.read(KNOWN_CONTRACTS), "contract_id", "contract_type"
    ) == [(1, "Pool"), (2, "Primary")]

    before = snapshot_files(out)
    ledger.load_contract_and_claim_batches(
        spark, inputs(claim_batches=claims, contract_batches=changes), out
    )
    assert snapshot_files(out) == before


def test_rows_without_service_key_are_held_with_failure_cause(spark, inputs, out):
    responses = [
        {
            "request_id": n,
            "lookup_text": str(n),
            "requested_at": utc(2025, 1, 1),
            "http_status": status,
            "reply_body": body,
        }
        for n, (status, body) in enumerate(
            [(200, '{"Digest":"k"}'), (200, "{}"), (503, None)]
        )
    ]
    data_dir = inputs(
        claim_batches=arrivals({1: [claim(f"CL_{n}") for n in range(4)]}),
        digest_replies=responses,
    )
    assert values(
        publishing.publish_with_service_keys(spark, data_dir, out),
        "nse_id",
        "published",
    ) == [("k", True), *[(None, False)] * 3]
    assert values(spark.read.parquet(f"{out}/held"), "lookup_text", "cause") == [
        ("1", "no_digest"),
        ("2", "error"),
        ("3", "no_reply"),
    ]
    assert values(spark.read.json(f"{out}/transactions"), "NSE_ID") == ["k"]
