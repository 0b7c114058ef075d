"""Ledger write operations: batch loads, backfills, repairs and archiving."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    row_number,
    struct,
)

from claimflow.functions.times import utc_month
from claimflow.operators.conflicts import (
    classify_arrivals,
    get_quarantined_arrivals,
    prefilter_stored_rows,
    with_dropped_duplicate,
)
from claimflow.operators.history import merge_contracts
from claimflow.operators.joins import anti_join_aggregated, build_lookup_table
from claimflow.operators.matching import with_claim_join_keys, join_contracts
from claimflow.operators.narrowing import BLOOM_KEYS
from claimflow.operators.transactions import DEFAULT_RULES, MappingRules
from claimflow.schemas import (
    CLAIM_CONTRACT_KEY,
    CLAIMS,
    CONTRACTS,
    LEDGER,
    TRANSACTION_KEY,
)
from claimflow.sources.batches import (
    compute_batch_checksums,
    have_same_rows,
    row_count,
    row_hash,
    get_pending_batches,
)
from claimflow.sources.folders import scratch_block
from claimflow.sources.ledger import (
    ACTIVE,
    ARCHIVE,
    KNOWN_CONTRACTS,
    OUTCOMES,
    PARKED,
    QUARANTINE,
    LedgerWriteBatch,
    Ledger,
    key_hash,
    parse_part_year,
)
from claimflow.sources.parquet import materialize

BACKFILL_BATCH = 0
KEYS_PER_BUCKET = 4_000_000


class IncompleteArchiveError(RuntimeError):
    """The archived rows do not match the rows being removed from the active ledger."""


def list_batch_numbers(df: DataFrame) -> list[int]:
    """Return the distinct batch numbers in ascending order."""
    return sorted(row.batch_no for row in df.select("batch_no").distinct().collect())


def with_batch_number(df: DataFrame, batch_no: Column | int) -> DataFrame:
    """Set ``batch_no`` on every row."""
    return df.withColumn("batch_no", lit(batch_no).cast("int"))


def next_batch_number(stored: DataFrame) -> int:
    return stored.agg(coalesce(F.max("batch_no"), lit(0))).first()[0] + 1


def assign_monthly_batches(claims: DataFrame, first_batch_no: int) -> DataFrame:
    """Assign consecutive batch numbers by creation month; claims with a null creation date come last."""
    with_month = claims.withColumn("batch_month", utc_month("creation_date"))
    # There are few distinct months, so they can be numbered in one task and broadcast.
    months = with_month.select(col("batch_month").alias("month")).distinct()
    month_rank = row_number().over(Window.orderBy(asc_nulls_last("month")))
    month_batches = broadcast(
        with_batch_number(months, month_rank + first_batch_no - 1)
    )
    return with_month.join(
        month_batches, col("batch_month").eqNullSafe(col("month"))
    ).drop("month")


def stage_batches(
    ledger: Ledger,
    arrivals: DataFrame,
    contracts: DataFrame,
    rules: MappingRules = DEFAULT_RULES,
) -> LedgerWriteBatch | None:
    """Stage the new transactions and quarantined rows from ``arrivals`` without committing them.

    A finished batch is recognized by the checksum of its claims, regardless of their arrival ids, and is
    skipped entirely. If its claims have changed, nothing is written and ``ChangedBatchError`` is raised.
    Returns None if there are no new batches.

    A load that is too large for a Bloom filter first builds a key index, which the ledger then maintains.
    """
    pending = _prepare_new_batches(ledger, _hash_batch_rows(arrivals, CLAIMS.names))
    if not pending:
        return None
    classified = classify_arrivals(
        arrivals.filter(col("batch_no").isin(list(pending))), contracts, ledger, rules
    )
    added = classified.filter(col("outcome") == "added").withColumn(
        "arrived_batch_no", col("batch_no")
    )
    return _stage_change(ledger, classified, added, pending)


def _hash_batch_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select("batch_no", row_hash(columns).alias("content"))


def _prepare_new_batches(ledger: Ledger, row_hashes: DataFrame) -> dict[int, str]:
    """Return the checksums of the pending batches, and index the ledger's keys if the load is large."""
    pending = get_pending_batches(
        compute_batch_checksums(row_hashes.distinct(), ["content"]),
        ledger.finished_batches,
        ledger.folder,
    )
    if (incoming_count := sum(map(row_count, pending.values()))) > BLOOM_KEYS:
        # The bucket count only grows in powers of two, so the index is rarely rebuilt.
        required_buckets = (
            1
            << (
                (incoming_count + ledger.transactions().count()) // KEYS_PER_BUCKET
            ).bit_length()
        )
        ledger.index_keys(max(required_buckets, ledger.key_buckets))
    return pending


def _stage_change(
    ledger: Ledger, classified: DataFrame, added: DataFrame, batches: dict[int, str]
) -> LedgerWriteBatch:
    write_batch = LedgerWriteBatch(ledger)
    added_outcomes = write_batch.append(ACTIVE, added).select(
        "arrival_id", "batch_no", lit("added").alias("outcome")
    )
    rejected = classified.filter(col("outcome") != "added")
    write_batch.append(QUARANTINE, get_quarantined_arrivals(rejected))
    write_batch.append(
        OUTCOMES,
        with_dropped_duplicate(rejected).unionByName(
            added_outcomes, allowMissingColumns=True
        ),
    )
    write_batch.finished_batches |= batches
    return write_batch


def load_batches(
    ledger: Ledger,
    arrivals: DataFrame,
    contracts: DataFrame,
    rules: MappingRules = DEFAULT_RULES,
) -> None:
    """Append the new transactions of whole batches, and quarantine their conflicts."""
    with scratch_block(ledger.spark):
        write_batch = stage_batches(ledger, arrivals, contracts, rules)
    if write_batch is not None:
        write_batch.commit()


def load_with_contracts(
    ledger: Ledger,
    arrivals: DataFrame,
    changes: DataFrame,
    initial_contracts: DataFrame,
    rules: MappingRules = DEFAULT_RULES,
) -> None:
    """Load batches of contract changes and claims, starting from the contracts stored in the ledger.

    A claim is loaded in the first batch, at or after its own, in which its contract is known, and is parked
    until then. Contracts, parked claims, transactions and quarantine are updated in a single commit.
    Finished batches are handled as in :func:`stage_batches`.
    """
    pending = _prepare_new_batches(
        ledger,
        _hash_batch_rows(arrivals, CLAIMS.names).union(
            _hash_batch_rows(changes, CONTRACTS.names)
        ),
    )
    if not pending:
        return
    batch_no = col("batch_no")
    first_batch_no = lit(min(pending))
    arrivals = arrivals.filter(batch_no.isin(list(pending)))
    changes = changes.filter(batch_no.isin(list(pending)))
    known_contracts = (
        ledger.read(KNOWN_CONTRACTS)
        if KNOWN_CONTRACTS.name in ledger.parts
        else initial_contracts
    )
    contract_versions = with_claim_join_keys(
        changes.unionByName(
            with_batch_number(known_contracts, first_batch_no), allowMissingColumns=True
        )
    )

    with scratch_block(ledger.spark):
        first_seen = materialize(
            build_lookup_table(
                contract_versions,
                CLAIM_CONTRACT_KEY,
                F.min("batch_no").alias("known_since"),
            )
        )
        claims = arrivals.select(PARKED.schema.names).union(ledger.read(PARKED))
        claims = materialize(
            join_contracts(claims, first_seen, "left", spread_by="arrival_id")
        )
        matched_claims = claims.filter(isnotnull("known_since")).withColumns(
            {
                "arrived_batch_no": batch_no,
                "batch_no": greatest(batch_no, "known_since"),
            }
        )
        contracts = first_seen.withColumnRenamed(
            "contract_source_system", "source_system"
        )
        classified = classify_arrivals(matched_claims, contracts, ledger, rules)
        # Duplicates of an added row are loaded in the same batch, but may have arrived in an earlier one.
        join_keys = [*TRANSACTION_KEY, "batch_no"]
        arrival_batches = classified.select(*join_keys, "arrival_id").join(
            matched_claims.select("arrival_id", "arrived_batch_no"), "arrival_id"
        )
        earliest = arrival_batches.groupBy(join_keys).agg(
            F.min("arrived_batch_no").alias("arrived_batch_no")
        )
        write_batch = _stage_change(
            ledger,
            classified,
            classified.filter(col("outcome") == "added").join(earliest, join_keys),
            pending,
        )
        write_batch.replace(
            KNOWN_CONTRACTS, merge_contracts(known_contracts, changes)[0]
        )
        write_batch.replace(PARKED, claims.filter(isnull("known_since")))
    write_batch.commit()


def backfill(ledger: Ledger, exported: DataFrame) -> DataFrame:
    """Insert the earliest exported row for each key missing from the ledger, and return the inserted rows."""
    value_columns = [name for name in exported.columns if name not in TRANSACTION_KEY]
    sort_key = struct(isnull("system_timestamp"), "system_timestamp", "line_id")
    earliest = exported.groupBy(TRANSACTION_KEY).agg(
        min_by(struct(*value_columns), sort_key).alias("line")
    )
    earliest = materialize(earliest.withColumn("key_hash", key_hash()))
    stored = prefilter_stored_rows(ledger, earliest)
    missing = anti_join_aggregated(earliest, stored, TRANSACTION_KEY).select(
        *TRANSACTION_KEY, "line.*"
    )
    inserted = materialize(
        with_batch_number(missing, BACKFILL_BATCH).select("line_id", *LEDGER.names)
    )
    if not inserted.isEmpty():
        write_batch = LedgerWriteBatch(ledger)
        write_batch.append(ACTIVE, inserted)
        write_batch.commit()
    return inserted


def replace_transactions(ledger: Ledger, transactions: DataFrame) -> None:
    """Overwrite the active and archive layers in one commit, routing each row by its ``layer`` column."""
    write_batch = LedgerWriteBatch(ledger)
    for layer in (ACTIVE, ARCHIVE):
        write_batch.replace(layer, transactions.filter(col("layer") == layer.name))
    write_batch.commit()


def archive_before(ledger: Ledger, cutoff: date | str) -> None:
    """Move the rows with a business date before ``cutoff`` to the archive. Rows with a null date stay active.

    Only parts whose year starts before the cutoff are read, and only those whose year spans the
    cutoff are rewritten.
    """
    cutoff = date.fromisoformat(cutoff) if isinstance(cutoff, str) else cutoff
    year_by_part = {
        part: parse_part_year(part) for part in ledger.parts.get(ACTIVE.name, [])
    }
    affected_parts = [
        part
        for part, year in year_by_part.items()
        if year is not None and (year, 1, 1) < cutoff.timetuple()[:3]
    ]
    is_before_cutoff = col("business_date") < lit(cutoff).cast("date")
    to_archive = ledger.read(ACTIVE, affected_parts).filter(is_before_cutoff)
    if to_archive.isEmpty():
        return
    write_batch = LedgerWriteBatch(ledger, same_rows=True)
    if not have_same_rows(write_batch.append(ARCHIVE, to_archive), to_archive):
        raise IncompleteArchiveError(
            f"the archive in {ledger.folder} differs from the rows it should hold"
        )
    write_batch.withdraw(ACTIVE, affected_parts)
    if cutoff_year_parts := [
        part for part in affected_parts if year_by_part[part] == cutoff.year
    ]:
        write_batch.append(
            ACTIVE, ledger.read(ACTIVE, cutoff_year_parts).filter(~is_before_cutoff)
        )
    write_batch.commit()
