"""Tests for ledger loads, replays, failure recovery and archiving."""

import random
from datetime import date

import pytest

from claimflow.operators import loading
from claimflow.operators.conflicts import classify_arrivals
from claimflow.operators.transactions import to_transactions
from claimflow.schemas import LEDGER, LONG, TRANSACTIONS, table
from claimflow.sources.batches import ChangedBatchError
from claimflow.sources.folders import list_names, get_shared_folder
from claimflow.sources.ledger import (
    ACTIVE,
    ARCHIVE,
    OUTCOMES,
    QUARANTINE,
    LedgerWriteBatch,
    Ledger,
    parse_part_year,
)
from claimflow.sources.parquet import materialize
from tests.helpers import (
    arrivals,
    assert_same_rows,
    claim,
    contract,
    snapshot_files,
    make_df,
    transaction,
    utc,
    values,
)

OLD_LOSS_DATE = date(2020, 1, 1)
FIRST_BATCH = [claim("CL_1", 10, date_of_loss=OLD_LOSS_DATE), claim("CL_2", 20)]
SECOND_BATCH = [
    FIRST_BATCH[0],
    claim("CL_2", 99),
    claim("CL_3", 30),
    claim("CL_3", 30),
    claim("CL_4", 1),
    claim("CL_4", 2),
    claim(None, 5),
]
EXPECTED_REJECTIONS = [
    (1, "conflict_in_batch"),
    (2, "conflict_in_batch"),
    (5, "null_key"),
    (99, "conflict_with_ledger"),
]


@pytest.fixture
def ledger(spark, tmp_path) -> Ledger:
    return Ledger.open(str(tmp_path), make_df(spark, LEDGER, []))


def load(ledger: Ledger, batches: dict[int, list[dict]]) -> None:
    spark = ledger.spark
    loading.load_batches(
        ledger,
        make_df(spark, "claim_batches", arrivals(batches)),
        make_df(spark, "contracts", [contract()]),
    )


def read_amounts(ledger: Ledger, layer=ACTIVE) -> list:
    return values(Ledger(ledger.spark, ledger.folder).read(layer), "conformed_value")


def refused(ledger: Ledger) -> list[tuple]:
    return values(
        Ledger(ledger.spark, ledger.folder).read(QUARANTINE),
        "conformed_value",
        "reason",
    )


def test_ledger_lifecycle(ledger, tmp_path):
    load(ledger, {1: FIRST_BATCH})
    first_snapshot = snapshot_files(tmp_path)
    load(ledger, {2: SECOND_BATCH})
    assert (
        read_amounts(ledger) == [10, 20, 30] and refused(ledger) == EXPECTED_REJECTIONS
    )

    second_snapshot = snapshot_files(tmp_path)
    assert first_snapshot.items() <= second_snapshot.items()
    load(ledger, {1: FIRST_BATCH, 2: SECOND_BATCH})
    assert snapshot_files(tmp_path) == second_snapshot

    with pytest.raises(ChangedBatchError, match="batch 2"):
        load(ledger, {2: [*SECOND_BATCH, claim("CL_5", 50)], 4: [claim("CL_6", 60)]})
    assert snapshot_files(tmp_path) == second_snapshot
    load(ledger, {4: [*SECOND_BATCH[:1], claim("CL_5", 50)]})
    assert (
        read_amounts(ledger) == [10, 20, 30, 50]
        and refused(ledger) == EXPECTED_REJECTIONS
    )

    loading.archive_before(ledger, date(2023, 1, 1))
    load(ledger, {3: [FIRST_BATCH[0]]})
    assert (
        read_amounts(ledger) == [20, 30, 50]
        and read_amounts(ledger, ARCHIVE) == [10]
        and refused(ledger) == EXPECTED_REJECTIONS
    )
    assert set(ledger.finished_batches) == {1, 2, 3, 4}


def test_load_removes_only_its_own_temp_tables(spark, ledger):
    unrelated_df = materialize(make_df(spark, LEDGER, [transaction()]))
    tables_before = list_names(spark, f"{get_shared_folder(spark)}/claimflow")
    load(ledger, {1: FIRST_BATCH})
    assert list_names(spark, f"{get_shared_folder(spark)}/claimflow") == tables_before
    assert read_amounts(ledger) == [10, 20] and unrelated_df.count() == 1


@pytest.mark.parametrize(
    "failing_layer", [QUARANTINE, OUTCOMES], ids=lambda layer: layer.name
)
def test_load_is_atomic_when_a_write_fails(ledger, monkeypatch, failing_layer):
    load(ledger, {1: FIRST_BATCH})
    original_append = LedgerWriteBatch.append

    def fail_on_layer(write_batch, layer, rows):
        if layer is failing_layer:
            raise OSError("the disk is gone")
        return original_append(write_batch, layer, rows)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(LedgerWriteBatch, "append", fail_on_layer)
        load(ledger, {2: SECOND_BATCH})
    assert read_amounts(ledger) == [10, 20] and refused(ledger) == []

    load(Ledger(ledger.spark, ledger.folder), {2: SECOND_BATCH})
    assert (
        read_amounts(ledger) == [10, 20, 30] and refused(ledger) == EXPECTED_REJECTIONS
    )


def test_stale_writer_cannot_commit(spark, ledger):
    stale_writer = LedgerWriteBatch(Ledger(spark, ledger.folder))
    concurrent_writer = LedgerWriteBatch(ledger)
    stale_writer.append(ACTIVE, make_df(spark, LEDGER, [transaction(value=1)]))
    concurrent_writer.append(ACTIVE, make_df(spark, LEDGER, [transaction(value=2)]))
    concurrent_writer.commit()
    with pytest.raises(FileExistsError):
        stale_writer.commit()
    assert read_amounts(ledger) == [2]


def test_archiving_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    rows = [transaction(value=1, business_date=OLD_LOSS_DATE)] * 2
    rows += [transaction(value=2), transaction(value=3, business_date=None)]
    ledger = Ledger.open(str(tmp_path), make_df(spark, LEDGER, rows))
    original_append = LedgerWriteBatch.append
    with monkeypatch.context() as patch, pytest.raises(loading.IncompleteArchiveError):
        patch.setattr(
            LedgerWriteBatch,
            "append",
            lambda write_batch, layer, rows: original_append(
                write_batch, layer, rows.distinct()
            ),
        )
        loading.archive_before(ledger, "2023-01-01")
    assert read_amounts(ledger) == [1, 1, 2, 3] and read_amounts(ledger, ARCHIVE) == []

    loading.archive_before(ledger, "2023-01-01")
    first_snapshot = snapshot_files(tmp_path)
    loading.archive_before(ledger, "2023-01-01")
    assert snapshot_files(tmp_path) == first_snapshot
    loading.archive_before(ledger, "2030-01-01")
    assert read_amounts(ledger) == [3] and values(
        ledger.by_layer(), "archive_year"
    ) == [2020, 2020, 2024, None]
    assert_same_rows(ledger.transactions(), make_df(spark, LEDGER, rows))


def test_archiving_rewrites_only_year_partition_containing_cutoff(spark, tmp_path):
    days = [
        date(2021, 3, 1),
        date(2022, 3, 1),
        date(2022, 9, 1),
        date(2023, 3, 1),
        None,
    ]
    ledger = Ledger.open(
        str(tmp_path),
        make_df(spark, LEDGER, [transaction(business_date=day) for day in days]),
    )
    parts_before = set(ledger.parts["active"])
    loading.archive_before(ledger, date(2022, 6, 1))
    assert {
        parse_part_year(part) for part in parts_before & set(ledger.parts["active"])
    } == {2023, None}
    assert [
        parse_part_year(part) for part in set(ledger.parts["active"]) - parts_before
    ] == [2022]
    assert [parse_part_year(part) for part in ledger.superseded_parts()] == [2021, 2022]
    assert values(ledger.read(ACTIVE), "business_date") == days[2:]


def test_backfill_is_idempotent(spark, tmp_path):
    ledger = Ledger.open(
        str(tmp_path), make_df(spark, LEDGER, [transaction("stored", 1)])
    )
    rows = [
        transaction("stored", 2),
        transaction("new", 3, system_timestamp=None),
        transaction("new", 4),
    ]
    rows += [transaction("new", 5, system_timestamp=utc(2030, 1, 1))]
    export_df = make_df(
        spark,
        table(TRANSACTIONS, line_id=LONG),
        [row | {"line_id": n} for n, row in enumerate(rows)],
    )

    assert values(loading.backfill(ledger, export_df), "line_id") == [2]
    first_snapshot = snapshot_files(tmp_path)
    assert (
        loading.backfill(ledger, export_df).isEmpty()
        and snapshot_files(tmp_path) == first_snapshot
    )
    assert values(ledger.transactions(), "conformed_value", "batch_no") == [
        (1, 1),
        (4, 0),
    ]


def test_classifying_all_batches_matches_sequential_loads(spark):
    choice = random.Random(3).choice

    def make_random_claim() -> dict:
        claim_id = choice(
            [
                None,
                *[
                    f"{prefix}_{number}"
                    for prefix in ("CL", "CL", "RX")
                    for number in range(25)
                ],
            ]
        )
        return claim(
            claim_id, choice([1, 1, 1, None]), contract_id=choice([1, 1, 1, 2, 3])
        )

    def get_key(row: dict) -> tuple:
        return row["contract_id"], row["claim_id"][3:]

    def get_payload(row: dict) -> tuple:
        return row["claim_id"][:2], row["amount"]

    initial_claims = [
        row for row in (make_random_claim() for _ in range(15)) if row["claim_id"]
    ]
    arrival_rows = arrivals(
        {batch_no: [make_random_claim() for _ in range(70)] for batch_no in range(1, 7)}
    )
    stored, expected = {(get_key(row), get_payload(row)) for row in initial_claims}, {}
    for batch_no in range(1, 7):
        batch, added = [
            row for row in arrival_rows if row["batch_no"] == batch_no
        ], set()
        for row in batch:
            if row["contract_id"] == 3:
                outcome = "unmatched"
            elif row["claim_id"] is None:
                outcome = "null_key"
            elif (get_key(row), get_payload(row)) in stored | added:
                outcome = "duplicate"
            elif any(get_key(row) == stored_key for stored_key, _ in stored):
                outcome = "conflict_with_ledger"
            elif (
                len(
                    {
                        get_payload(other)
                        for other in batch
                        if other["claim_id"] and get_key(other) == get_key(row)
                    }
                )
                > 1
            ):
                outcome = "conflict_in_batch"
            else:
                outcome = "added"
                added.add((get_key(row), get_payload(row)))
            expected[row["arrival_id"]] = outcome
        stored |= added

    contracts_df = make_df(spark, "contracts", [contract(1), contract(1), contract(2)])
    classified_df = classify_arrivals(
        make_df(spark, "claim_batches", arrival_rows),
        contracts_df,
        to_transactions(make_df(spark, "claims", initial_claims)),
    )
    assert dict(values(classified_df, "arrival_id", "outcome")) == expected
    assert len(set(expected.values())) == 6
