"""Route rejected batches to the ledger's dead-letter table so they do not block other batches."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from claimflow.operators.loading import with_batch_number, load_batches, stage_batches
from claimflow.operators.transactions import DEFAULT_RULES, MappingRules
from claimflow.schemas import CLAIM_BATCHES
from claimflow.sources.batches import ChangedBatchError
from claimflow.sources.folders import scratch_block
from claimflow.sources.ledger import REFUSED, LedgerWriteBatch, Ledger

log = logging.getLogger(__name__)


def load_or_set_aside(
    ledger: Ledger,
    arrivals: DataFrame,
    contracts: DataFrame,
    rules: MappingRules = DEFAULT_RULES,
) -> None:
    """Load new batches, and dead-letter in full any batch that reuses a batch number with different claims.

    Rejected rows are stored unchanged with ``reason`` set to changed_batch, or withdrawn_batch if the number belongs
    to a withdrawn batch. Redeliveries of the same rejected content are recorded only once.
    """
    try:
        load_batches(ledger, arrivals, contracts, rules)
    except ChangedBatchError as error:
        log.warning(
            "%s; its rows are set aside in %s/%s", error, ledger.folder, REFUSED.name
        )
        _write_dead_letters(ledger, arrivals, error.checksums)
        load_batches(
            ledger,
            arrivals.filter(~col("batch_no").isin(list(error.checksums))),
            contracts,
            rules,
        )


def resubmit_dead_letters(
    ledger: Ledger,
    rejected_batch_no: int,
    batch_no: int,
    contracts: DataFrame,
    rules: MappingRules = DEFAULT_RULES,
) -> None:
    """Load the dead letters of ``rejected_batch_no`` as new batch ``batch_no``, and remove them in the same commit.

    Normal deduplication drops any redelivered rows. This is a no-op if there are no matching dead letters.
    """
    dead_letters = ledger.read(REFUSED)
    is_target_batch = col("batch_no") == rejected_batch_no
    with scratch_block(ledger.spark):
        renumbered = with_batch_number(
            dead_letters.filter(is_target_batch), batch_no
        ).select(CLAIM_BATCHES.names)
        write_batch = stage_batches(ledger, renumbered, contracts, rules)
    if write_batch is not None:
        write_batch.replace(REFUSED, dead_letters.filter(~is_target_batch))
        write_batch.commit()


def _write_dead_letters(
    ledger: Ledger, arrivals: DataFrame, checksums: dict[int, str]
) -> None:
    recorded = ledger.notes.get("refused_batches", [])
    if new_rejections := [
        rejection
        for rejection in map(list, checksums.items())
        if rejection not in recorded
    ]:
        batch_no = col("batch_no")
        reason = when(
            batch_no.isin(list(ledger.withdrawals)), "withdrawn_batch"
        ).otherwise("changed_batch")
        write_batch = LedgerWriteBatch(ledger)
        write_batch.append(
            REFUSED,
            arrivals.filter(batch_no.isin(list(dict(new_rejections)))).withColumn(
                "reason", reason
            ),
        )
        write_batch.notes["refused_batches"] = recorded + new_rejections
        write_batch.commit()
