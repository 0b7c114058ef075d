"""Jobs that load, archive and repair the transaction ledger.

Jobs that modify the ledger operate on ``out_dir/ledger``. If it does not exist, it is initialized from
the input table ``ledger``, which is never modified. To run any other job on the stored ledger, pass
``out_dir`` as its first data directory.
"""

from collections.abc import Callable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, lit

from claimflow.functions.money import total
from claimflow.operators import (
    conflicts,
    dead_letters,
    ledger_reports,
    loading,
    packing,
    release,
    upkeep,
    withdrawal,
)
from claimflow.operators.published_lines import (
    get_valid_transactions,
    parse_published_lines,
)
from claimflow.operators.seals import SealTable
from claimflow.operators.transactions import DEFAULT_RULES, MappingRules
from claimflow.schemas import LEDGER
from claimflow.sources.folders import resolve_output_folder, generate_unique_name
from claimflow.sources.ledger import ACTIVE, OUTCOMES, QUARANTINE, Ledger
from claimflow.sources.parquet import replace_batches, write_table, write_version
from claimflow.sources.tables import (
    Folders,
    read_table,
    read_tables,
    find_stored_ledger,
)

ARCHIVE_CUTOFF = date(2023, 1, 1)
NEXT_ARCHIVE_CUTOFF = date(2024, 1, 1)


def incremental_load(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    rules: MappingRules = DEFAULT_RULES,
    key_buckets: int | None = None,
    set_aside_changed: bool = False,
) -> DataFrame:
    """Append new transactions from the incoming batches to the ledger and return the full ledger.

    Duplicates of stored rows are dropped, and rows with conflicts or missing keys are quarantined.
    Earlier batches are not modified, and reloading a batch is idempotent. A committed batch redelivered with
    different claims fails the job, or is routed to the ledger's dead letters if ``set_aside_changed`` is set.

    ``key_buckets`` builds a bucketed key index up front instead of waiting until a very large load needs it.
    """
    ledger = _open_ledger(spark, data_dir, out_dir)
    if key_buckets is not None:
        ledger.index_keys(key_buckets)
    load_fn = (
        dead_letters.load_or_set_aside if set_aside_changed else loading.load_batches
    )
    load_fn(ledger, *read_tables(spark, data_dir, "claim_batches", "contracts"), rules)
    return ledger.transactions()


def resume_incremental_load(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Simulate recovery from a load interrupted during its second batch, and return per-batch totals.

    The first run commits one batch and stages the next without committing it. The second run
    resumes from persisted state only and loads the remaining batches. The first batch is then
    resubmitted.
    """
    arrivals, contracts = read_tables(spark, data_dir, "claim_batches", "contracts")
    batch_no = col("batch_no")
    batch_numbers = loading.list_batch_numbers(arrivals)
    ledger = _open_ledger(spark, data_dir, out_dir)
    if batch_numbers:
        interrupted_batch = batch_numbers[:2][-1]
        loading.load_batches(
            ledger, arrivals.filter(batch_no < interrupted_batch), contracts
        )
        loading.stage_batches(
            ledger, arrivals.filter(batch_no == interrupted_batch), contracts
        )

        ledger = Ledger(spark, ledger.folder)
        loading.load_batches(ledger, arrivals, contracts)
        loading.load_batches(
            ledger, arrivals.filter(batch_no == batch_numbers[0]), contracts
        )

    received_counts = (
        ledger.read(OUTCOMES)
        .groupBy(batch_no)
        .agg(
            count("*").alias("claim_rows"),
            count_if(col("outcome") == "unmatched").alias("unmatched_rows"),
        )
    )
    added_totals = (
        _get_loaded_rows(ledger)
        .groupBy(batch_no)
        .agg(
            count("*").alias("added_rows"),
            total("conformed_value").alias("added_value"),
        )
    )
    return received_counts.join(added_totals, "batch_no", "left").fillna(
        0, ["added_rows", "added_value"]
    )


def load_contract_and_claim_batches(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    rules: MappingRules = DEFAULT_RULES,
) -> DataFrame:
    """Load contract and claim batches together, deferring each claim until its contract arrives.

    The ledger persists the merged contracts and pending claims for the next run, so the inputs only
    need to contain new batches. Returns the transactions added by loads, each with the batch in
    which its claim first arrived.
    """
    ledger = _open_ledger(spark, data_dir, out_dir)
    arrivals, changes, contracts = read_tables(
        spark, data_dir, "claim_batches", "contract_batches", "contracts"
    )
    loading.load_with_contracts(ledger, arrivals, changes, contracts, rules)
    return _get_loaded_rows(ledger).select(*LEDGER.names, "arrived_batch_no")


def release_quarantine(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    batch_no: int | None = None,
    load_first: bool = True,
) -> DataFrame:
    """Apply data steward decisions to the quarantine and load the accepted rows as a new ledger batch.

    ``batch_no`` defaults to the highest existing batch number plus one. If ``load_first`` is false, the
    incoming batches are not read and the release runs against the stored ledger only.
    """
    ledger = _open_ledger(spark, data_dir, out_dir)
    if load_first:
        loading.load_batches(
            ledger, *read_tables(spark, data_dir, "claim_batches", "contracts")
        )
    if batch_no is None:
        batch_no = max(
            loading.next_batch_number(ledger.transactions()),
            max(ledger.finished_batches, default=0) + 1,
        )
    return release.release_from_quarantine(
        ledger, read_table(spark, data_dir, "quarantine_decisions"), batch_no
    )


def withdraw_batch(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    batch_no: int | None = None,
    load_first: bool = True,
) -> DataFrame:
    """Roll back an incorrectly loaded batch and reprocess later batches as if it had never been loaded.

    ``batch_no`` defaults to the second loaded batch, or the only one. If ``load_first`` is false, no input is
    read and the rollback runs against the stored ledger only. Returns the removed and added rows.
    """
    ledger = _open_ledger(spark, data_dir, out_dir)
    if load_first:
        loading.load_batches(
            ledger, *read_tables(spark, data_dir, "claim_batches", "contracts")
        )
    if batch_no is None and not ledger.finished_batches:
        return withdrawal.diff_versions(ledger, ledger)
    return withdrawal.withdraw(
        ledger,
        sorted(ledger.finished_batches)[:2][-1] if batch_no is None else batch_no,
    )


def verify_sealed_batches(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    verify_only: bool = False,
) -> DataFrame:
    """Write integrity seals for new batches to ``out_dir/seals`` and verify them after each maintenance job.

    Archiving, repair and compaction each write their own version under ``out_dir/versions``, which is checked against
    the seals only. With ``verify_only``, nothing is written and the ledger in ``data_dir`` is verified.
    """
    folder = resolve_output_folder(spark, out_dir)
    seals, version_dirs = SealTable(spark, f"{folder}/seals"), {"current": data_dir}
    if not verify_only:
        seals.seal_new_batches(read_table(spark, data_dir, "ledger"))
        jobs = {
            "archived": archive_transactions,
            "repaired": repair_missing_digests,
            "compacted": compact_ledger,
        }
        run_id = generate_unique_name()
        version_dirs = {name: f"{folder}/versions/{run_id}/{name}" for name in jobs}
        for name, job in jobs.items():
            job(spark, data_dir, version_dirs[name])
    reports = [
        seals.verify(read_table(spark, version_dir, "ledger")).select(
            lit(name).alias("ledger_version"), "*"
        )
        for name, version_dir in version_dirs.items()
    ]
    return reduce(DataFrame.union, reports)


def maintain_ledger(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    cutoff: date = NEXT_ARCHIVE_CUTOFF,
) -> DataFrame:
    """Load, repair, compact, archive and report on a stored ledger, then load the latest batch.

    Each step is also a standalone job. The report is written to ``out_dir/monthly_totals``. Returns both layers.
    Maintenance is skipped only on an exact rerun: same cutoff, same latest batch and no ledger changes since.
    """
    folder = resolve_output_folder(spark, out_dir)
    arrivals, contracts = read_tables(spark, data_dir, "claim_batches", "contracts")
    latest_batch = loading.next_batch_number(arrivals) - 1
    ledger = _open_ledger(spark, data_dir, folder)
    loading.load_batches(
        ledger, arrivals.filter(col("batch_no") != latest_batch), contracts
    )
    run_params = {"cutoff": str(cutoff), "newest_batch": latest_batch}
    if ledger.notes.get("upkeep") != run_params | {"last_version": ledger.version}:
        repair_missing_digests(spark, data_dir, folder)
        compact_ledger(spark, data_dir, folder)
        archive_transactions(spark, data_dir, folder, cutoff)
        ledger = Ledger(spark, ledger.folder)
        write_table(
            ledger_reports.monthly_totals(ledger.transactions()),
            f"{folder}/monthly_totals",
        )
        # Write the marker before the final load, so a retry after a later failure does not archive that load's rows.
        ledger.note(
            "upkeep",
            run_params
            | {
                "last_version": ledger.version
                + 1
                + (latest_batch not in ledger.finished_batches)
            },
        )
    loading.load_batches(
        ledger, arrivals.filter(col("batch_no") == latest_batch), contracts
    )
    return ledger.by_layer().drop("archive_year")


def archive_transactions(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    cutoff: date = ARCHIVE_CUTOFF,
    small_part_bytes: int = packing.SMALL_PART_BYTES,
) -> DataFrame:
    """Archive transactions dated before ``cutoff`` and return the active and archive layers.

    Parts smaller than ``small_part_bytes`` left by earlier loads are then compacted into a few files.
    """
    ledger = _open_ledger(spark, data_dir, out_dir)
    loading.archive_before(ledger, cutoff)
    packing.compact_small_parts(ledger, small_part_bytes)
    return ledger.by_layer()


def load_beside_archive(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    cutoff: date = ARCHIVE_CUTOFF,
    next_cutoff: date = NEXT_ARCHIVE_CUTOFF,
) -> DataFrame:
    """Archive, load and archive again, then return totals by layer and batch.

    The load deduplicates against both layers, so a redelivered archived transaction is not reinserted.
    """
    ledger = _open_ledger(spark, data_dir, out_dir)
    loading.archive_before(ledger, cutoff)
    loading.load_batches(
        ledger, *read_tables(spark, data_dir, "claim_batches", "contracts")
    )
    loading.archive_before(ledger, next_cutoff)
    return (
        ledger.by_layer()
        .groupBy("layer", "batch_no")
        .agg(
            count("*").alias("row_count"), total("conformed_value").alias("total_value")
        )
    )


def backfill_ledger(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Backfill missing transactions from historical JSON exports as batch 0 and return the inserted rows."""
    exported = get_valid_transactions(
        parse_published_lines(read_table(spark, data_dir, "export_lines"))
    )
    return loading.backfill(_open_ledger(spark, data_dir, out_dir), exported)


def dedupe_against_ledger(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the first arrival for each incoming transaction key that is not already in the ledger.

    If ``data_dir`` contains a stored ledger with a key index, a bucketed join is used regardless of batch size.
    """
    ledger = find_stored_ledger(spark, data_dir) or read_table(
        spark, data_dir, "ledger"
    )
    return conflicts.deduplicate_new_arrivals(
        read_table(spark, data_dir, "claim_batches"), ledger
    )


def quarantine_conflicts(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Write the arrivals a load would reject, with reasons, to ``out_dir/quarantine`` without loading anything.

    Each processed batch overwrites its previous output, even if it no longer has any rejected rows.
    """
    arrivals, contracts = read_tables(spark, data_dir, "claim_batches", "contracts")
    ledger = find_stored_ledger(spark, data_dir, out_dir) or read_table(
        spark, data_dir, "ledger"
    )
    classified = conflicts.classify_arrivals(arrivals, contracts, ledger)
    quarantined = conflicts.get_quarantined_arrivals(classified).select(
        QUARANTINE.schema.names
    )
    folder = f"{resolve_output_folder(spark, out_dir)}/quarantine"
    return replace_batches(
        quarantined, folder, loading.list_batch_numbers(arrivals)
    ).select(
        "arrival_id",
        "batch_no",
        "claim_id",
        col("contract_source_system_id").alias("contract_id"),
        col("conformed_value").alias("amount"),
        "nse_id",
        "reason",
    )


def audit_ledger_digests(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """List stored transactions whose key does not match the digest of their claim number."""
    return upkeep.find_digest_mismatches(read_table(spark, data_dir, "ledger"))


def repair_missing_digests(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Commit a new ledger version with missing keys filled in where it is safe to do so.

    Returns its rows with the action taken on each, and also writes them to ``out_dir/repaired_ledger``.
    """
    return _apply_ledger_fix(
        spark, data_dir, out_dir, upkeep.repair_digests, "repaired_ledger"
    )


def compact_ledger(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Commit a new ledger version without the duplicates left by replayed runs.

    Returns its rows with the number of copies each represents, and also writes them to ``out_dir/compacted_ledger``.
    """
    return _apply_ledger_fix(
        spark, data_dir, out_dir, upkeep.compact, "compacted_ledger"
    )


def _apply_ledger_fix(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None,
    fix: Callable[[DataFrame], DataFrame],
    audit_table: str,
) -> DataFrame:
    folder = resolve_output_folder(spark, out_dir)
    ledger = Ledger(spark, f"{folder}/ledger")
    if ledger.version:
        transactions = ledger.with_layers()
    else:
        transactions = read_table(spark, data_dir, "ledger").withColumn(
            "layer", lit(ACTIVE.name)
        )
    corrected = write_version(fix(transactions), f"{folder}/{audit_table}")
    loading.replace_transactions(ledger, corrected)
    return corrected.drop(*set(transactions.columns) - set(LEDGER.names))


def _get_loaded_rows(ledger: Ledger) -> DataFrame:
    return ledger.with_layers().filter(isnotnull("arrival_id"))


def _open_ledger(spark: SparkSession, data_dir: Folders, out_dir: str | None) -> Ledger:
    folder = resolve_output_folder(spark, out_dir)
    ledger = Ledger(spark, f"{folder}/ledger")
    return (
        ledger
        if ledger.version
        else Ledger.open(ledger.folder, read_table(spark, data_dir, "ledger"))
    )
