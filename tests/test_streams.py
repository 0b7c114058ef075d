"""Tests that streams neither lose nor duplicate rows across micro-batch boundaries, restarts and replays."""

import json
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from claimflow.cli import discover_jobs
from claimflow.plans.sql import render_statement
from claimflow.schemas import LONG, TEXT, table
from claimflow.sources.tables import read_table
from claimflow.streaming.loads import ClaimFeedStream
from claimflow.streaming.monitors import ContractAlertStream, LateContractStream
from claimflow.streaming.storage import EpochTable, CompactingTable, UpsertTable
from claimflow.streaming.stream import LateRowsError
from tests.awkward_tables import RECEIPTS, generate_edge_case_tables
from tests.helpers import (
    arrivals,
    assert_same_rows,
    claim,
    contract,
    make_df,
    write_landing_file,
    run_sql,
    utc,
    values,
    write_inputs,
)

TABLES = generate_edge_case_tables(seed=4)
COUNTS = table(key=TEXT, count=LONG)


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("data"), **TABLES)


def batches(*batch_numbers: int) -> list[dict]:
    return [row for row in TABLES["claim_batches"] if row["batch_no"] in batch_numbers]


def delete_last_commit(output_dir: Path) -> None:
    """Simulate a crash after a micro-batch is written but before it is committed to the checkpoint."""
    commits_dir = output_dir / "progress" / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
    for file in (last_commit, commits_dir / f".{last_commit.name}.crc"):
        file.unlink(missing_ok=True)


def run_with_failures(
    make_stream, tmp_path: Path, table_name: str, deliveries: list[list[dict]]
):
    """Process each delivery with a new stream instance, forcing a replay of the second delivery."""
    for index, rows in enumerate(deliveries):
        write_landing_file(tmp_path / "landing", table_name, rows)
        make_stream().catch_up(str(tmp_path / "landing"))
        if index == 1:
            delete_last_commit(tmp_path / "out")
    return make_stream()


def test_alert_stream_handles_contracts_exceeding_max_group_rows(spark, data, tmp_path):
    stream = run_with_failures(
        lambda: ContractAlertStream(
            spark, str(tmp_path / "out"), 100_000, max_group_rows=5
        ),
        tmp_path,
        "claim_batches",
        [batches(3), batches(4), batches(5, 9)],
    )
    assert_same_rows(
        stream.read(), run_sql(data, render_statement("stream_contract_alerts"))
    )


def test_feed_stream_routes_every_line_exactly_once(spark, data, tmp_path):
    lines = TABLES["claim_feed"]
    stream = run_with_failures(
        lambda: ClaimFeedStream(spark, str(tmp_path / "out")),
        tmp_path,
        "claim_feed",
        [lines[0::3], lines[1::3], lines[2::3]],
    )
    assert_same_rows(
        stream.read(), run_sql(data, render_statement("stream_load_claim_feed"))
    )
    routed = (
        stream.claims.read()
        .withColumn("bad_columns", lit(""))
        .unionByName(stream.rejected.read().drop("raw"))
    )
    assert_same_rows(routed, run_sql(data, render_statement("load_claims")))


@pytest.mark.parametrize("ahead", LateContractStream.inputs)
def test_either_input_can_lag_and_salts_persist_across_restarts(
    spark, data, tmp_path, ahead
):
    (lagging_input,) = set(LateContractStream.inputs) - {ahead}
    write_landing_file(tmp_path / "landing", ahead, TABLES[ahead])
    sorted_rows = sorted(TABLES[lagging_input], key=lambda row: row["received_at"])
    # Split the input between rows that share the same timestamp.
    split = (
        next(
            index
            for index, row in enumerate(sorted_rows)
            if row["received_at"] == RECEIPTS[2]
        )
        + 5
    )
    skewed_df = make_df(spark, "claims", [claim()] * 5000)
    for rows, past_claims, spread in (
        (sorted_rows[:split], skewed_df, 2),
        (sorted_rows[split:], skewed_df.limit(0), 3),
    ):
        write_landing_file(tmp_path / "landing", lagging_input, rows)
        stream = LateContractStream(
            spark, str(tmp_path / "out"), timedelta(days=14), past_claims, spread=spread
        )
        stream.catch_up(str(tmp_path / "landing"))
    assert (
        len(json.loads((tmp_path / "out" / "salts.json").read_text())["busy_contracts"])
        == 1
    )
    assert_same_rows(
        stream.read(), run_sql(data, render_statement("stream_claims_meet_contracts"))
    )


def test_incomplete_epoch_is_not_read(spark, tmp_path):
    counts = EpochTable(spark, str(tmp_path), COUNTS)
    for epoch in (9, 10):
        counts.write(epoch, make_df(spark, COUNTS, [{"count": epoch}]))
    (tmp_path / "epoch=10" / "_SUCCESS").unlink()
    assert values(counts.read(), "count") == [9, 10]
    (tmp_path / "epoch=10" / "_COMPLETE").unlink()
    assert values(counts.read(), "count") == [9]


def test_compaction_limits_directories_read_as_epochs_grow(spark, tmp_path):
    counts = CompactingTable(
        spark, str(tmp_path / "counts"), COUNTS, ["count"], fan_in=3
    )
    for epoch in (0, 1, 2, 2, 3, 4, 5, 6, 7, 8, 8, 9):
        counts.append(epoch, make_df(spark, COUNTS, [{"count": epoch}]))
    assert [values(counts.read(before), "count") for before in (0, 8, None)] == [
        [],
        [*range(8)],
        [*range(10)],
    ]
    assert len({Path(file).parent for file in counts.read().inputFiles()}) == 2


def test_newly_skewed_contract_gets_more_salts_and_late_rows_are_reported(
    spark, tmp_path
):
    def make_claims(day: int, count: int) -> list[dict]:
        return [
            row | {"received_at": utc(2025, 1, day)}
            for row in arrivals({day: [claim()] * count})
        ]

    def make_contract_change(day: int) -> list[dict]:
        return [
            contract()
            | {"change_id": day, "batch_no": day, "received_at": utc(2025, 1, day, 12)}
        ]

    skewed_df = make_df(spark, "claims", [claim()] * 5000)
    for day, past_claims in ((5, skewed_df.limit(0)), (9, skewed_df)):
        write_landing_file(tmp_path / "landing", "claim_batches", make_claims(day, 30))
        write_landing_file(
            tmp_path / "landing", "contract_batches", make_contract_change(day)
        )
        stream = LateContractStream(
            spark, str(tmp_path / "out"), timedelta(days=14), past_claims
        )
        stream.catch_up(str(tmp_path / "landing"))
    assert len(list((tmp_path / "out" / "later_salts").glob("*.json"))) == 1
    assert values(stream.read(), "change_id") == [5] * 30 + [9] * 60

    write_landing_file(tmp_path / "landing", "claim_batches", make_claims(1, 1))
    for _ in range(2):
        with pytest.raises(LateRowsError, match="1 dropped"):
            stream.catch_up(str(tmp_path / "landing"))
    stream.accept_lost_rows()
    stream.catch_up(str(tmp_path / "landing"))


def test_upsert_table_is_consistent_across_snapshots_and_replays(spark, tmp_path):
    counts = UpsertTable(
        spark,
        str(tmp_path),
        COUNTS,
        lambda df: df.groupBy("key").agg(F.sum("count").alias("count")),
        2,
    )
    for epoch in (0, 1, 1, 2, 3, 4, 4):
        counts.upsert(
            epoch, make_df(spark, COUNTS, [{"key": "all", "count": 10**epoch}])
        )
    history = [
        values(counts.read(before=epoch), "count") for epoch in (0, 1, 2, 4, None)
    ]
    assert history == [[], [1], [11], [1111], [11111]]
    assert sorted(folder.name for folder in (tmp_path / "snapshots").iterdir()) == [
        "epoch=1",
        "epoch=3",
    ]
