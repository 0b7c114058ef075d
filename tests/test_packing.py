"""Compaction limits the ledger's file count without changing any rows."""

import shutil
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from claimflow.operators.packing import IncompleteCompactionError, compact_small_parts
from claimflow.plans.ledger import archive_transactions
from claimflow.schemas import LEDGER
from claimflow.sources.folders import get_folder_size
from claimflow.sources.ledger import (
    ACTIVE,
    OUTCOMES,
    QUARANTINE,
    LedgerWriteBatch,
    Ledger,
)
from tests.helpers import assert_same_rows, claim, snapshot_files, make_df, transaction
from tests.ledgers import build_ledger, reopen_ledger

DAYS = [date(2020, 1, 1), date(2023, 1, 1), date(2024, 1, 1), None]


def duplicate_parts(ledger: Ledger, num_loads: int) -> None:
    """Copy every part to simulate the files from `num_loads` loads without the cost of running them."""
    for layer, parts in ledger.parts.items():
        copies = {
            part.replace("part=", f"part=copy{n}-"): part
            for part in parts
            for n in range(1, num_loads)
        }
        for copy, part in copies.items():
            shutil.copytree(
                f"{ledger.folder}/{layer}/{part}", f"{ledger.folder}/{layer}/{copy}"
            )
        parts += copies
    LedgerWriteBatch(ledger).commit()


def test_compacts_fifty_small_loads_into_one_file_per_year(spark, tmp_path):
    claims = [claim(f"CL_{n}", date_of_loss=day) for n, day in enumerate(DAYS)] + [
        claim(None),
        claim("CL_2"),
    ]
    ledger_before = build_ledger(
        spark, tmp_path / "ledger", {1: claims[:4], 2: [*claims[3:], claim("CL_9")]}
    )
    duplicate_parts(ledger_before, 50)
    assert len(ledger_before.transactions().inputFiles()) == 200

    archive_transactions(spark, str(tmp_path / "no input"), str(tmp_path))
    ledger_after = reopen_ledger(ledger_before)
    assert (
        list(
            Counter(
                Path(file).parent.name
                for file in ledger_after.transactions().inputFiles()
            ).values()
        )
        == [1] * 4
    )
    assert_same_rows(
        ledger_after.with_layers().drop("layer"),
        ledger_before.with_layers().drop("layer"),
    )
    for layer in (QUARANTINE, OUTCOMES):
        assert len(ledger_after.read(layer).inputFiles()) == 1
        assert_same_rows(ledger_after.read(layer), ledger_before.read(layer))

    compacted_files = snapshot_files(tmp_path)
    assert (
        compact_small_parts(ledger_after) == 0
        and snapshot_files(tmp_path) == compacted_files
    )


def test_skips_large_parts_and_does_not_commit_incomplete_compaction(
    spark, tmp_path, monkeypatch
):
    ledger = build_ledger(
        spark, tmp_path, opening=[transaction(str(n), n) for n in range(3000)]
    )
    (large_part,), write_batch = ledger.parts[ACTIVE.name], LedgerWriteBatch(ledger)
    for _ in range(2):
        write_batch.append(ACTIVE, make_df(spark, LEDGER, [transaction()]))
    write_batch.commit()
    size_threshold = get_folder_size(
        spark, f"{ledger.folder}/{ACTIVE.name}/{large_part}"
    )
    original_append = LedgerWriteBatch.append

    with monkeypatch.context() as patch, pytest.raises(IncompleteCompactionError):
        patch.setattr(
            LedgerWriteBatch,
            "append",
            lambda write_batch, layer, rows: original_append(
                write_batch, layer, rows.distinct()
            ),
        )
        compact_small_parts(ledger, size_threshold)
    assert len(reopen_ledger(ledger).parts[ACTIVE.name]) == 3

    assert compact_small_parts(ledger, size_threshold) == 2
    assert (
        reopen_ledger(ledger).parts[ACTIVE.name][:-1] == [large_part]
        and ledger.transactions().count() == 3002
    )
