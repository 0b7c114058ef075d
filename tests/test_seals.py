"""Tests that batch seals (checksums) detect every row change without false positives. Tampered data is synthetic."""

from datetime import date
from decimal import Decimal

from claimflow.operators.seals import SealTable
from claimflow.plans.ledger import archive_transactions, verify_sealed_batches
from claimflow.schemas import LEDGER
from tests.helpers import (
    snapshot_files,
    make_df,
    settings,
    transaction,
    utc,
    values,
    write_inputs,
)

A = transaction("a", 1)
B = transaction("", 2, business_date=date(2020, 1, 1), creation_date=None)
SEALED = [A, A, A, B]
OTHER_VALUES = {
    "contract_source_system": "Europe 3 ",
    "contract_source_system_id": 2,
    "source_system_id": None,
    "transaction_type": "corporate",
    "transaction_direction": "",
    "conformed_value": Decimal("2.00001"),
    "business_date": date(2020, 1, 2),
    "creation_date": utc(1970, 1, 1),
    "system_timestamp": utc(2024, 6, 1, 0, 0, 0, 1),
    "nse_id": None,
}
TAMPERED = [
    [A, B],
    [A, B, B, B],
    [
        A,
        A,
        A | {"conformed_value": B["conformed_value"]},
        B | {"conformed_value": A["conformed_value"]},
    ],
    [A, A, A, B | {"creation_date": B["system_timestamp"], "system_timestamp": None}],
    *([A, A, A, B | {name: value}] for name, value in OTHER_VALUES.items()),
]


def flatten_batches(batches: dict[int, list[dict]]) -> list[dict]:
    return [
        row | {"batch_no": batch_no}
        for batch_no, rows in batches.items()
        for row in rows
    ]


def test_verify_detects_changes_and_ignores_row_order_and_time_zone(spark, tmp_path):
    seals = SealTable(spark, str(tmp_path))
    tampered_batches = dict(enumerate(TAMPERED, 10))
    seals.seal_new_batches(
        make_df(
            spark,
            LEDGER,
            flatten_batches(dict.fromkeys([1, 2, *tampered_batches], SEALED)),
        )
    )
    ledger_df = make_df(
        spark, LEDGER, flatten_batches({1: SEALED[::-1], 3: [A]} | tampered_batches)
    ).repartition(5)
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        results = values(
            seals.verify(ledger_df), "batch_no", "sealed_rows", "found_rows", "status"
        )
    assert results[:3] == [
        (1, 4, 4, "intact"),
        (2, 4, 0, "missing"),
        (3, 0, 1, "unsealed"),
    ]
    assert results[3:] == [
        (batch_no, 4, len(rows), "changed")
        for batch_no, rows in tampered_batches.items()
    ]

    initial_seals = snapshot_files(tmp_path)
    seals.seal_new_batches(ledger_df)
    all_seals = snapshot_files(tmp_path)
    seals.seal_new_batches(ledger_df)
    assert (
        initial_seals.items() < all_seals.items()
        and snapshot_files(tmp_path) == all_seals
    )
    assert values(seals.verify(ledger_df).filter("status = 'intact'"), "batch_no") == [
        1,
        3,
    ]


def test_verify_only_reads_active_and_archive_layers_without_writing(spark, tmp_path):
    rows = flatten_batches({1: SEALED, 2: [B]})
    output_dir = str(tmp_path / "out")
    SealTable(spark, f"{output_dir}/seals").seal_new_batches(
        make_df(spark, LEDGER, rows)
    )
    archive_transactions(spark, write_inputs(tmp_path / "in", ledger=rows), output_dir)
    before = snapshot_files(output_dir)
    result_df = verify_sealed_batches(spark, output_dir, output_dir, verify_only=True)
    assert values(result_df, "ledger_version", "status") == [("current", "intact")] * 2
    assert snapshot_files(output_dir) == before
