"""Lookup tests using a fake service with simulated responses and failures."""

import time
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest

from claimflow.operators.lookups import make_live_service
from claimflow.operators.service_calls import ServiceCaller, CallPolicy
from claimflow.plans.keys import enrich_by_lookup
from tests.helpers import (
    arrivals,
    claim,
    contract,
    snapshot_files,
    values,
    write_inputs,
)


def test_calls_live_service_once_per_stem_and_records_failures(spark, tmp_path):
    call_log_path = str(tmp_path / "calls.txt")

    def fetch(text: str) -> tuple[int, str]:
        with open(call_log_path, "a", encoding="utf-8") as log:
            log.write(f"{text}\n")
        if text == "2":
            raise TimeoutError("no answer")
        return {
            "1": (200, '{"Digest":"one"}'),
            "3": (503, "busy"),
            "4": (200, "<html>"),
            "5&#": (200, "{}"),
        }[text]

    claim_ids = ["CL_1", "RX_1", "CL_1", "CL_2", "CL_3", "CL_4", "CL_5&#", None]
    arrival_rows = arrivals({1: [*map(claim, claim_ids), claim("CL_6", contract_id=2)]})
    data_dir = write_inputs(
        tmp_path / "in", claim_batches=arrival_rows, contracts=[contract()]
    )
    enriched_df = enrich_by_lookup(
        spark,
        data_dir,
        str(tmp_path),
        make_live_service(fetch, tasks=2, policy=CallPolicy(attempts=1)),
    )

    assert values(enriched_df, "lookup_text", "nse_id", "outcome") == [
        *[("1", "one", "ok")] * 3,
        ("2", None, "error"),
        ("3", None, "error"),
        ("4", None, "bad_body"),
        ("5&#", "", "ok"),
        (None, None, "no_id"),
    ]
    assert values(
        spark.read.parquet(str(tmp_path / "failed_lookups")),
        "lookup_text",
        "http_status",
        "error",
    ) == [
        ("2", None, "TimeoutError: no answer"),
        ("3", 503, None),
        ("4", 200, None),
    ]
    assert sorted(Path(call_log_path).read_text().split()) == [
        "1",
        "2",
        "3",
        "4",
        "5&#",
    ]


def test_retries_transient_failures_and_reruns_fetch_only_missing_keys(spark, tmp_path):
    call_log_path = str(tmp_path / "calls.txt")

    def fetch(text: str) -> tuple[int, str]:
        """Fail the first `int(text)` calls for a numeric stem, then succeed."""
        with open(call_log_path, "a", encoding="utf-8") as log:
            log.write(f"{text}\n")
        call_no = Path(call_log_path).read_text().split().count(text)
        if text == "unknown":
            return 404, ""
        if call_no > int(text):
            return 200, f'{{"Digest":"key {text}"}}'
        if call_no == 1:
            raise TimeoutError("no answer")
        return 429, "slow down"

    def run_enrichment(run_name: str, *stems: str) -> list:
        claims = arrivals({1: [claim(f"CL_{stem}") for stem in stems]})
        data_dir = write_inputs(
            tmp_path / run_name, claim_batches=claims, contracts=[contract()]
        )
        return values(
            enrich_by_lookup(
                spark, data_dir, str(tmp_path), make_live_service(fetch, tasks=2)
            ),
            "nse_id",
        )

    assert run_enrichment("first", "0", "2", "4", "unknown") == [
        "key 0",
        "key 2",
        None,
        None,
    ]
    assert Counter(Path(call_log_path).read_text().split()) == {
        "0": 1,
        "2": 3,
        "4": 3,
        "unknown": 1,
    }
    assert run_enrichment("second", "2", "4", "unknown") == ["key 2", "key 4", None]
    assert values(
        spark.read.parquet(str(tmp_path / "failed_lookups")), "lookup_text"
    ) == ["unknown"]
    assert run_enrichment("third", "0") == ["key 0"]
    assert Counter(Path(call_log_path).read_text().split()) == {
        "0": 1,
        "2": 3,
        "4": 5,
        "unknown": 2,
    }


def test_resumes_after_crash_without_losing_or_duplicating_responses(spark, tmp_path):
    stems = [str(number) for number in range(30)]
    request_batches = []
    healthy_service = make_live_service(
        lambda text: (200, f'{{"Digest":"key {text}"}}'), tasks=1
    )

    def flaky_service(texts_df):
        request_batches.append(values(texts_df, "lookup_text"))
        if len(request_batches) == 3:
            raise SystemError("the application died")
        return healthy_service(texts_df)

    claims = arrivals({1: [claim(f"CL_{stem}") for stem in stems]})
    data_dir = write_inputs(
        tmp_path / "in", claim_batches=claims, contracts=[contract()]
    )
    with pytest.raises(SystemError):
        enrich_by_lookup(
            spark, data_dir, str(tmp_path), flaky_service, stems_per_wave=10
        )
    checkpoint_files = snapshot_files(tmp_path / "answers")

    enriched_df = enrich_by_lookup(
        spark, data_dir, str(tmp_path), flaky_service, stems_per_wave=30
    )
    assert dict(values(enriched_df, "lookup_text", "nse_id")) == {
        stem: f"key {stem}" for stem in stems
    }
    first_batch, second_batch, failed_batch, retried_batch = request_batches
    assert retried_batch == failed_batch and sorted(
        first_batch + second_batch + failed_batch
    ) == sorted(stems)
    assert (
        checkpoint_files
        and checkpoint_files.items() <= snapshot_files(tmp_path / "answers").items()
    )
    assert values(
        spark.read.parquet(str(tmp_path / "answers")), "lookup_text"
    ) == sorted(stems)


def test_per_task_rate_limit_includes_retries():
    call_times = []
    policy = CallPolicy(attempts=2, first_wait=0, calls_per_second=400)
    caller = ServiceCaller(
        lambda text: call_times.append(time.monotonic()) or (503, ""),
        policy,
        tasks=4,
        open_calls=8,
    )
    start = time.monotonic()
    list(caller.replies([pa.record_batch({"lookup_text": ["text"] * 20})]))
    assert len(call_times) == 40 and all(
        ts - start >= 0.99 * i / 100 for i, ts in enumerate(sorted(call_times))
    )


def test_exponential_backoff_is_capped():
    policy = CallPolicy(first_wait=1, longest_wait=6)
    assert all(
        limit / 2 <= policy.wait_after(failures) <= limit
        for failures, limit in enumerate([1, 2, 4, 6, 6], 1)
    )
