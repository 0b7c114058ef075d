"""Key store tests using a fake lookup service with simulated responses and failures."""

from collections import Counter
from pathlib import Path

import pytest

from claimflow.operators.key_store import KeyStore
from claimflow.operators.lookups import make_live_service, make_replay_service
from claimflow.plans.keys import maintain_key_store
from claimflow.plans.sql import render_statement
from claimflow.sources.batches import BatchFolder, ChangedBatchError
from tests.awkward_tables import generate_edge_case_tables
from tests.helpers import (
    arrivals,
    assert_same_rows,
    claim,
    snapshot_files,
    make_df,
    run_sql,
    settings,
    values,
    write_inputs,
)


def batches(spark, ids_by_batch: dict[int, list[str | None]]):
    return make_df(
        spark,
        "claim_batches",
        arrivals({batch_no: map(claim, ids) for batch_no, ids in ids_by_batch.items()}),
    )


def test_skips_cached_keys_and_retries_failed_calls(spark, tmp_path):
    call_log_path = str(tmp_path / "calls.txt")
    store = KeyStore(spark, str(tmp_path / "store"))

    def fetch(text: str) -> tuple[int, str]:
        """Fail the first `int(text)` calls for this stem, then succeed."""
        with open(call_log_path, "a", encoding="utf-8") as log:
            log.write(f"{text}\n")
        call_no = Path(call_log_path).read_text().split().count(text)
        if call_no > int(text):
            return 200, f'{{"Digest":"key {text}"}}'
        if call_no == 1:
            raise TimeoutError("no answer")
        return [(503, "busy"), (200, "<html>"), (200, '{"Digest":""}')][call_no - 2]

    service = make_live_service(fetch, tasks=2)
    first_batch = {1: ["CL_0", "RX_0", "CL_2", "CL_9", None]}
    second_batch = {3: ["CL_0", "CL_1"]}
    store.take_batches(batches(spark, first_batch), service)
    initial_key_files = snapshot_files(tmp_path / "store" / "keys")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        store.take_batches(batches(spark, second_batch), service)

    assert values(store.stems(), *store.stems().columns) == [
        ("0", "key 0", 1, 1, 1),
        ("1", "key 1", 3, 3, 2),
        ("2", "key 2", 1, 3, 3),
        ("9", None, 1, None, 4),
    ]
    assert values(
        store.failed_calls().filter("lookup_text = '9'"), "call_no", "cause", "error"
    ) == [
        (1, "no_response", "TimeoutError: no answer"),
        (2, "http_error", None),
        (3, "bad_body", None),
        (4, "no_digest", None),
    ]
    assert (
        initial_key_files.items() < snapshot_files(tmp_path / "store" / "keys").items()
    )

    files_before = snapshot_files(tmp_path)
    store.take_batches(batches(spark, first_batch | second_batch), service)
    with pytest.raises(ChangedBatchError):
        store.take_batches(batches(spark, {3: ["CL_5"]}), service)
    with pytest.raises(ValueError, match="cannot take 2"):
        store.take_batches(batches(spark, {2: ["CL_5"]}), service)
    assert snapshot_files(tmp_path) == files_before
    assert Counter(Path(call_log_path).read_text().split()) == {
        "0": 1,
        "1": 2,
        "2": 3,
        "9": 4,
    }


def test_run_that_fails_before_storing_keys_is_not_committed(
    spark, tmp_path, monkeypatch
):
    store = KeyStore(spark, str(tmp_path))
    service = make_replay_service(make_df(spark, "digest_replies", []), 1)

    def fail_write(*args) -> None:
        raise OSError("the disk is gone")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(BatchFolder, "add", fail_write)
        store.take_batches(batches(spark, {1: ["CL_"]}), service, calls_per_batch=1)
    assert store.stems().isEmpty() and store.failed_calls().isEmpty()
    store.take_batches(batches(spark, {1: ["CL_"]}), service, calls_per_batch=1)
    assert values(store.failed_calls(), "lookup_text", "call_no", "cause") == [
        ("", 1, "no_reply")
    ]


def test_incremental_runs_match_full_run(spark, tmp_path):
    tables = generate_edge_case_tables(seed=3)
    for run_name, batch_numbers in (("first", (3, 4)), ("second", (5, 9))):
        batch_rows = [
            row for row in tables["claim_batches"] if row["batch_no"] in batch_numbers
        ]
        data_dir = write_inputs(
            tmp_path / run_name, **tables | {"claim_batches": batch_rows}
        )
        result_df = maintain_key_store(spark, data_dir, str(tmp_path / "out"))
    assert_same_rows(
        result_df,
        run_sql(
            write_inputs(tmp_path / "all", **tables),
            render_statement("maintain_key_store"),
        ),
    )
