"""Apply data steward decisions to a ledger's quarantined rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from claimflow.functions.times import run_timestamp
from claimflow.operators.conflicts import payload, prefilter_stored_rows
from claimflow.operators.joins import build_lookup_table, spread_join, with_exists_flag
from claimflow.schemas import ARRIVAL_ORDER, LEDGER
from claimflow.schemas import TRANSACTION_KEY_BY_DIGEST as KEY
from claimflow.sources.batches import ChangedBatchError
from claimflow.sources.ledger import (
    ACTIVE,
    CLOSED,
    QUARANTINE,
    LedgerWriteBatch,
    Ledger,
    key_hash,
)
from claimflow.sources.parquet import materialize

UNRESOLVED_OUTCOMES = ("pending", "no_key")
# Marks a release batch in the journal, in place of the checksum recorded for a delivered batch.
_RELEASE = "released"


def release_from_quarantine(
    ledger: Ledger, decisions: DataFrame, batch_no: int
) -> DataFrame:
    """Append accepted rows to the ledger as batch ``batch_no`` and close all resolved rows.

    Returns every currently or previously quarantined row, with the first ``outcome`` that applies:

    - ``rejected``, or ``pending`` if the latest decision is neither exactly ``reject`` nor ``accept``.
    - ``no_key``: the row has no key. Like a pending row, it stays in quarantine.
    - ``superseded``: a later accepted row has the same key.
    - ``duplicate``: the ledger already contains the same key and payload.
    - ``released``: the row is appended, even if its key exists, and its ledger columns are read back from storage.

    Closed rows are never reopened, so reapplying the same decisions is idempotent.
    """
    evaluated = materialize(_evaluate_decisions(ledger, decisions))
    is_unresolved = col("outcome").isin(*UNRESOLVED_OUTCOMES)
    released = evaluated.filter(col("outcome") == "released")
    if not evaluated.filter(~is_unresolved).isEmpty():
        write_batch = LedgerWriteBatch(ledger)
        if not released.isEmpty():
            existing_batch_rows = ledger.transactions().filter(
                col("batch_no") == batch_no
            )
            if batch_no in ledger.finished_batches or not existing_batch_rows.isEmpty():
                raise ChangedBatchError(
                    f"{ledger.folder} already has a batch {batch_no}; use a new number"
                )
            audit_columns = {
                "arrived_batch_no": col("batch_no"),
                "batch_no": lit(batch_no),
                "system_timestamp": run_timestamp(),
            }
            write_batch.append(ACTIVE, released.withColumns(audit_columns))
            write_batch.finished_batches[batch_no] = _RELEASE
        write_batch.append(CLOSED, evaluated.filter(~is_unresolved))
        write_batch.replace(QUARANTINE, evaluated.filter(is_unresolved))
        write_batch.commit()

    outcome_columns = ["arrival_id", "reason", "outcome"]
    outcomes = (
        evaluated.filter(is_unresolved)
        .select(outcome_columns)
        .union(ledger.read(CLOSED).select(outcome_columns))
    )
    release_batches = [
        number
        for number, checksum in ledger.finished_batches.items()
        if checksum == _RELEASE
    ]
    appended = ledger.with_layers().filter(col("batch_no").isin(release_batches))
    return outcomes.join(appended, "arrival_id", "left").select(
        *outcome_columns, *LEDGER.names
    )


def _evaluate_decisions(ledger: Ledger, decisions: DataFrame) -> DataFrame:
    """Return the quarantined rows with their latest decision and the resulting outcome."""
    latest_decisions = decisions.groupBy("arrival_id").agg(
        F.max(struct("decided_at", "decision_id", "decision")).alias("latest")
    )
    quarantined = materialize(
        ledger.read(QUARANTINE).join(
            latest_decisions.select("arrival_id", "latest.*"), "arrival_id", "left"
        )
    )

    accepted = quarantined.unionByName(ledger.read(CLOSED).drop("outcome")).filter(
        col("decision") == "accept"
    )
    last_accepted = materialize(
        build_lookup_table(
            accepted, KEY, F.max(struct(*ARRIVAL_ORDER)).alias("last")
        ).withColumn("key_hash", key_hash())
    )
    joined = spread_join(
        quarantined.withColumn("payload", payload()),
        last_accepted,
        KEY,
        "left",
        spread_by="arrival_id",
    )
    stored = prefilter_stored_rows(ledger, last_accepted).select(
        *KEY, payload().alias("payload")
    )
    outcome = (
        when(col("decision") == "reject", "rejected")
        .when(~col("decision").eqNullSafe("accept"), "pending")
        .when(isnull("nse_id"), "no_key")
        .when(col("last") != struct(*ARRIVAL_ORDER), "superseded")
        .when(col("is_stored"), "duplicate")
        .otherwise("released")
    )
    flagged = with_exists_flag(joined, stored, [*KEY, "payload"], "is_stored")
    return flagged.withColumn("outcome", outcome).select(CLOSED.schema.names)
