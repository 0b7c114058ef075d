"""Tests that withdrawing a batch leaves the ledger as if that batch had never been loaded."""

from datetime import date

import pytest

from claimflow.operators import loading
from claimflow.operators.withdrawal import WithdrawalError, withdraw
from claimflow.plans.ledger import withdraw_batch
from claimflow.sources.ledger import OUTCOMES, QUARANTINE, LedgerWriteBatch, Ledger
from tests.helpers import assert_same_rows, claim, snapshot_files, transaction, values
from tests.ledgers import make_load_inputs, build_ledger, reopen_ledger

OLD_CLAIM = claim("CL_6", 6, date_of_loss=date(2020, 1, 1))
BATCHES = {
    1: [claim("CL_1", 1), claim("CL_5", 50), claim("CL_5", 51)],
    2: [
        claim("CL_1", 9),
        claim("CL_2", 2),
        claim("CL_3", 3),
        claim("CL_4", 4),
        claim("CL_5", 5),
        OLD_CLAIM,
        claim(None),
    ],
    3: [
        claim("CL_2", 2),
        claim("CL_2", 2),
        claim("CL_3", 30),
        claim("CL_4", 4),
        claim("CL_4", 40),
        claim(None, 7),
    ],
    4: [
        claim("CL_1", 1),
        claim("CL_3", 3),
        claim("CL_3", 30),
        claim("CL_4", 41),
        claim("CL_8", 8),
    ],
}
# An opening transaction may share its batch number with a delivered batch.
OPENING_TRANSACTIONS = (transaction("opening", 99, batch_no=2),)


def select_batches(*batch_numbers: int) -> dict[int, list[dict]]:
    return {batch_no: BATCHES[batch_no] for batch_no in batch_numbers}


def assert_same_ledger(actual: Ledger, expected: Ledger) -> None:
    for read_table in (
        lambda ledger: ledger.with_layers().drop("layer"),
        lambda ledger: ledger.read(QUARANTINE),
        lambda ledger: ledger.read(OUTCOMES).select(
            "arrival_id", "batch_no", "outcome", "dropped.*"
        ),
    ):
        assert_same_rows(
            *(
                read_table(reopen_ledger(ledger)).drop("system_timestamp")
                for ledger in (actual, expected)
            )
        )


def test_successive_withdrawals_match_ledger_built_without_those_batches(
    spark, tmp_path, monkeypatch
):
    ledger = build_ledger(
        spark, tmp_path / "ledger", select_batches(1), opening=OPENING_TRANSACTIONS
    )
    initial_parts = {part for parts in ledger.parts.values() for part in parts}
    loading.load_batches(ledger, *make_load_inputs(spark, select_batches(2, 3, 4)))
    loading.archive_before(ledger, "2023-01-01")
    ledger_before = reopen_ledger(ledger)
    files_before = snapshot_files(ledger.folder)

    def fail_commit(write_batch: LedgerWriteBatch) -> None:
        raise OSError("the disk is gone")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(LedgerWriteBatch, "commit", fail_commit)
        withdraw(ledger, 2)
    assert reopen_ledger(ledger).parts == ledger_before.parts

    changes_df = withdraw_batch(
        spark, str(tmp_path / "no input"), str(tmp_path), load_first=False
    )
    assert values(changes_df, "change", "conformed_value", "batch_no") == [
        *[("added", 2, 3), ("added", 30, 3), ("added", 41, 4)],
        *[("removed", amount, 2) for amount in (2, 3, 4, 5, 6)],
    ]
    (added_at,), (loaded_at,) = (
        set(values(changes_df.filter(f"change = '{change_type}'"), "system_timestamp"))
        for change_type in ("added", "removed")
    )
    assert added_at > loaded_at
    ledger = reopen_ledger(ledger)
    assert_same_ledger(
        ledger,
        build_ledger(
            spark,
            tmp_path / "without 2",
            select_batches(1, 3, 4),
            opening=OPENING_TRANSACTIONS,
        ),
    )
    assert initial_parts <= {part for parts in ledger.parts.values() for part in parts}
    assert files_before.items() <= snapshot_files(ledger.folder).items()
    assert (
        Ledger(spark, ledger.folder, ledger_before.version).parts == ledger_before.parts
    )

    files_after = snapshot_files(ledger.folder)
    loading.load_batches(ledger, *make_load_inputs(spark, BATCHES))
    assert_same_rows(withdraw(ledger, 2), changes_df)
    assert snapshot_files(ledger.folder) == files_after

    withdraw(ledger, 3)
    assert_same_ledger(
        ledger,
        build_ledger(
            spark,
            tmp_path / "without 2 and 3",
            select_batches(1, 4),
            opening=OPENING_TRANSACTIONS,
        ),
    )


def test_withdraw_raises_if_batch_not_loaded(spark, tmp_path):
    with pytest.raises(WithdrawalError, match="batch 2"):
        withdraw(build_ledger(spark, tmp_path, opening=OPENING_TRANSACTIONS), 2)
