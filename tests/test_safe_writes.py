"""Tests that outputs are replaced atomically and each batch is computed and written exactly once."""

from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.sql.functions import lit

from claimflow.operators.publishing import publish_each_system
from claimflow.schemas import LEDGER
from claimflow.sources import batches, folders
from claimflow.sources.batches import BatchFolder, ChangedBatchError
from claimflow.sources.csv_files import write_csv
from claimflow.sources.json_lines import write_json_lines
from claimflow.sources.parquet import replace_batches, write_table
from tests.helpers import (
    claim,
    contract,
    snapshot_files,
    make_df,
    transaction,
    utc,
    values,
)


@contextmanager
def failing_renames(failing: range):
    """Fail the rename calls at the given zero-based indices. Failing all later calls too simulates a process crash."""
    call_counter = count()
    original_publish = folders.publish_folder

    def rename_or_fail(session, source: str, target: str) -> None:
        if next(call_counter) in failing:
            raise OSError("the store is gone")
        original_publish(session, source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="the store is gone"
    ):
        patch.setattr(folders, "publish_folder", rename_or_fail)
        yield


def write_parts(spark, folder, **texts: str) -> None:
    with folders.replacing_parts(spark, str(folder)) as staging_dir:
        for name, text in texts.items():
            folders.create_text(spark, f"{staging_dir}/{name}/rows", text)


def read_part_contents(folder) -> dict[str, str]:
    return {file.parent.name: file.read_text() for file in folder.glob("[!_]*/rows")}


@pytest.mark.parametrize("write", [write_json_lines, write_csv, write_table])
def test_failed_write_preserves_previous_output(spark, tmp_path, write):
    folder = str(tmp_path / "output")
    previous_df = write(spark.range(3), folder)
    before = snapshot_files(folder)
    failing = spark.range(0, 100, numPartitions=1).selectExpr(
        "if(id < 90, id, raise_error('broke')) AS id"
    )
    with pytest.raises(Exception, match="broke"):
        write(failing, folder)
    assert snapshot_files(tmp_path) == before and values(previous_df, "id") == [0, 1, 2]

    assert values(write(previous_df.filter("id > 0"), folder), "id") == [1, 2]
    (backup_dir,) = folders.list_output_backups(spark, folder)
    assert sorted(snapshot_files(backup_dir.removeprefix("file:")).values()) == sorted(
        before.values()
    )


def test_failed_swap_restores_previous_output(spark, tmp_path, monkeypatch):
    write_json_lines(spark.range(3), str(tmp_path / "output"))
    before = snapshot_files(tmp_path)
    original_publish = folders.publish_folder

    def fail_on_staging_dir(session, source: str, target: str) -> None:
        if "_draft" in source:
            raise OSError("the store is gone")
        original_publish(session, source, target)

    monkeypatch.setattr(folders, "publish_folder", fail_on_staging_dir)
    with pytest.raises(OSError):
        write_json_lines(spark.range(5), str(tmp_path / "output"))
    assert snapshot_files(tmp_path) == before


def test_replace_batches_preserves_data_on_failure_and_can_overwrite_its_source(
    spark, tmp_path
):
    previous_df = replace_batches(
        spark.range(4).selectExpr("id", "int(id % 2) AS batch_no"),
        str(tmp_path),
        [0, 1],
    )
    before = snapshot_files(tmp_path)
    failing = spark.range(0, 9, numPartitions=1).selectExpr(
        "if(id < 8, id, raise_error('broke')) id", "0 batch_no"
    )
    with pytest.raises(Exception, match="broke"):
        replace_batches(failing, str(tmp_path), [0, 1])
    assert snapshot_files(tmp_path) == before

    assert values(
        replace_batches(previous_df.filter("id = 2"), str(tmp_path), [0, 1]), "id"
    ) == [2]
    assert spark.read.parquet(f"{tmp_path}/batch_no=1").isEmpty()


@pytest.mark.parametrize("rename_no", range(5))
def test_partition_swap_rolls_back_when_any_rename_fails(spark, tmp_path, rename_no):
    old_parts = dict.fromkeys("acd", "old")
    new_parts = dict.fromkeys("abc", "new")
    write_parts(spark, tmp_path, **old_parts)
    before = snapshot_files(tmp_path)
    with failing_renames(range(rename_no, rename_no + 1)):
        write_parts(spark, tmp_path, **new_parts)
    assert snapshot_files(tmp_path) == before

    with failing_renames(range(rename_no, 100)):
        write_parts(spark, tmp_path, **new_parts)
    folders.recover_output(spark, str(tmp_path))
    assert read_part_contents(tmp_path) == old_parts

    write_parts(spark, tmp_path, **new_parts)
    folders.recover_output(spark, str(tmp_path))
    assert read_part_contents(tmp_path) == old_parts | new_parts


def test_write_after_crash_restores_previous_output_first(spark, tmp_path):
    folder = str(tmp_path / "output")
    write_table(spark.range(3), folder)
    with failing_renames(range(1, 100)):
        write_table(spark.range(5), folder)
    assert not (tmp_path / "output").exists()

    with pytest.raises(Exception, match="broke"):
        write_table(
            spark.range(1).selectExpr("bigint(raise_error('broke')) AS id"), folder
        )
    assert values(spark.read.parquet(folder), "id") == [0, 1, 2]


def test_swap_recovery_preserves_later_single_partition_write(spark, tmp_path):
    with failing_renames(range(1, 100)):
        write_parts(spark, tmp_path, a="lost", b="lost")
    with folders.replacing(spark, f"{tmp_path}/a") as staging_dir:
        folders.create_text(spark, f"{staging_dir}/rows", "own")
    write_parts(spark, tmp_path, c="later")
    assert read_part_contents(tmp_path) == {"a": "own", "c": "later"}


def test_previous_source_system_output_is_backed_up(spark, tmp_path):
    contracts = make_df(spark, "contracts", [contract()])
    system_dir = tmp_path / "transactions" / "run_system=POL_A"
    publish_each_system(make_df(spark, "claims", [claim()]), contracts, str(tmp_path))
    before = snapshot_files(system_dir)
    assert publish_each_system(
        make_df(spark, "claims", []), contracts, str(tmp_path)
    ).isEmpty()
    (backup_dir,) = folders.list_output_backups(spark, str(system_dir))
    assert (
        sorted(snapshot_files(backup_dir.removeprefix("file:")).values())
        == sorted(before.values())
        != []
    )


def test_scratch_cleanup_rejects_folder_not_created_by_current_run(spark, tmp_path):
    with pytest.raises(ValueError, match="not made by this run"):
        folders.delete_scratch_folder(spark, str(tmp_path))
    assert tmp_path.exists()


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_batch_is_computed_once_and_identified_by_checksum(
    spark, tmp_path, monkeypatch, file_format
):
    output = BatchFolder(spark, str(tmp_path), LEDGER, file_format)
    pass_count = spark.sparkContext.accumulator(0)

    def count_passes(record_batches):
        pass_count.add(1)
        yield from record_batches

    df = make_df(spark, LEDGER, [transaction("a"), transaction(None, None)])
    assert (
        output.add_one(df.coalesce(1).mapInArrow(count_passes, LEDGER), None, lambda: 5)
        == 5
    )
    assert pass_count.value == 1 and output.finished() == output.checksums(
        output.read()
    )

    before = snapshot_files(tmp_path)
    assert (
        output.add_one(df.withColumn("system_timestamp", lit(utc(2030, 1, 1))), None)
        == 5
    )
    with pytest.raises(ChangedBatchError):
        output.add_one(df.limit(1), 5)
    assert snapshot_files(tmp_path) == before

    def raise_disk_error(*args) -> None:
        raise OSError("the disk is gone")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(batches, "create_text", raise_disk_error)
        output.add_one(df.limit(1), None)
    assert output.add_one(df.limit(0), None) == 6
    assert values(output.read(), "batch_no") == [5, 5]
