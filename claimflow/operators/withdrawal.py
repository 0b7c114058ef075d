"""Roll back a batch that was loaded into a ledger by mistake.

A batch affects later batches only through the keys it added, so only later arrivals with those keys are
reprocessed, using the quarantined rows and dropped duplicates retained in the ledger.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from claimflow.functions.times import run_timestamp
from claimflow.operators.conflicts import (
    payload,
    get_quarantined_arrivals,
    resolve_conflicts,
    with_dropped_duplicate,
)
from claimflow.operators.joins import spread_join
from claimflow.operators.narrowing import prefilter_by_key_hash
from claimflow.schemas import ARRIVAL_ORDER, LEDGER
from claimflow.schemas import TRANSACTION_KEY_BY_DIGEST as KEY
from claimflow.sources.folders import scratch_block
from claimflow.sources.ledger import (
    ACTIVE,
    KNOWN_CONTRACTS,
    INCOMING_TRANSACTION_SCHEMA,
    OUTCOMES,
    QUARANTINE,
    TRANSACTION_LAYERS,
    LedgerWriteBatch,
    Ledger,
    key_hash,
)
from claimflow.sources.parquet import materialize


class WithdrawalError(ValueError):
    """Raised when the ledger lacks the history needed to withdraw a batch."""


def withdraw(ledger: Ledger, batch_no: int) -> DataFrame:
    """Commit a ledger version as if the batch had never been loaded, and return the :func:`diff_versions` result.

    Both transaction layers, the quarantine and the outcomes are updated in one commit, and only parts containing
    affected rows are rewritten. Rows closed by a data steward stay closed. The batch number remains reserved,
    so redelivering the batch does not restore it, and withdrawing it again returns the original result.
    """
    if batch_no not in ledger.withdrawals:
        _require_history(ledger, batch_no)
        with scratch_block(ledger.spark):
            write_batch = _stage_withdrawal(ledger, batch_no)
        write_batch.notes["withdrawals"] = [
            *ledger.withdrawals.items(),
            (batch_no, ledger.version + 1),
        ]
        write_batch.commit()
    version = ledger.withdrawals[batch_no]
    return diff_versions(
        *(
            Ledger(ledger.spark, ledger.folder, version_no)
            for version_no in (version - 1, version)
        )
    )


def diff_versions(old: Ledger, new: Ledger) -> DataFrame:
    """Return the transactions that differ between two versions, with ``change`` set to ``added`` or ``removed``.

    Parts shared by both versions are not read.
    """
    old_rows = old.transactions_beyond(new)
    new_rows = new.transactions_beyond(old)
    signed_rows = old_rows.withColumn("sign", lit(-1)).union(
        new_rows.withColumn("sign", lit(1))
    )
    net_changes = (
        signed_rows.groupBy(LEDGER.names)
        .agg(F.sum("sign").alias("gain"))
        .filter(col("gain") != 0)
    )
    change_type = when(col("gain") > 0, "added").otherwise("removed")
    return net_changes.select(
        explode(array_repeat(change_type, F.abs("gain").cast("int"))).alias("change"),
        *LEDGER.names,
    )


def _require_history(ledger: Ledger, batch_no: int) -> None:
    if KNOWN_CONTRACTS.name in ledger.parts:
        raise WithdrawalError(
            f"the batches in {ledger.folder} also changed contracts, which cannot be undone"
        )
    is_unrecoverable = (
        (col("batch_no") > batch_no)
        & (col("outcome") == "duplicate")
        & isnull("dropped")
    )
    outcomes = ledger.read(OUTCOMES).filter(col("batch_no") >= batch_no)
    arrival_count, unrecoverable_count = outcomes.agg(
        count_if(col("batch_no") == batch_no), count_if(is_unrecoverable)
    ).first()
    if not arrival_count:
        raise WithdrawalError(
            f"no load has brought a batch {batch_no} to {ledger.folder}"
        )
    if unrecoverable_count:
        raise WithdrawalError(
            f"later loads of {ledger.folder} did not keep the copies that they dropped"
        )


def _stage_withdrawal(ledger: Ledger, batch_no: int) -> LedgerWriteBatch:
    is_target_batch = col("batch_no") == batch_no
    is_later_batch = col("batch_no") > batch_no
    # The ledger's initial rows may have the same batch number, but were not added by a load.
    was_added = is_target_batch & isnotnull("arrival_id")
    withdrawn_keys = materialize(
        ledger.with_layers()
        .filter(was_added)
        .select(*KEY, key_hash().alias("key_hash"))
    )

    def filter_by_withdrawn_keys(df: DataFrame) -> DataFrame:
        return spread_join(
            prefilter_by_key_hash(df, key_hash(), withdrawn_keys),
            withdrawn_keys.select(KEY),
            KEY,
            "left_semi",
        )

    dropped_duplicates = (
        ledger.read(OUTCOMES)
        .filter(isnotnull("dropped"))
        .select(*ARRIVAL_ORDER, "dropped.*")
    )
    replay_candidates = dropped_duplicates.union(
        ledger.read(QUARANTINE).select(
            *ARRIVAL_ORDER, *INCOMING_TRANSACTION_SCHEMA.names
        )
    ).filter(is_later_batch)
    remaining_rows = filter_by_withdrawn_keys(
        ledger.with_layers().filter(~was_added)
    ).select(*KEY, payload().alias("payload"))
    resolved = materialize(
        resolve_conflicts(
            materialize(filter_by_withdrawn_keys(replay_candidates)),
            materialize(remaining_rows.distinct()),
        )
    )

    def drop_affected_rows(df: DataFrame) -> DataFrame:
        return df.filter(~is_target_batch).join(
            resolved.select(ARRIVAL_ORDER), ARRIVAL_ORDER, "left_anti"
        )

    write_batch = LedgerWriteBatch(ledger)
    for layer in TRANSACTION_LAYERS:
        write_batch.rewrite(layer, was_added, lambda df: df.filter(~was_added))
    audit_columns = {
        "system_timestamp": run_timestamp(),
        "arrived_batch_no": col("batch_no"),
    }
    write_batch.append(
        ACTIVE, resolved.filter(col("outcome") == "added").withColumns(audit_columns)
    )
    for layer, new_rows in (
        (QUARANTINE, get_quarantined_arrivals(resolved)),
        (OUTCOMES, with_dropped_duplicate(resolved)),
    ):
        write_batch.rewrite(layer, is_target_batch | is_later_batch, drop_affected_rows)
        write_batch.append(layer, new_rows)
    return write_batch
