"""Compact the small ledger parts produced by frequent loads into a few large files."""

import math
from collections import defaultdict

from claimflow.sources.batches import have_same_rows
from claimflow.sources.folders import get_folder_size
from claimflow.sources.ledger import (
    LAYERS,
    LedgerWriteBatch,
    Layer,
    Ledger,
    parse_part_year,
)

SMALL_PART_BYTES = 128 << 20


class IncompleteCompactionError(RuntimeError):
    """The rows of a compacted part do not match the rows of the parts it should replace."""


def compact_small_parts(ledger: Ledger, threshold_bytes: int = SMALL_PART_BYTES) -> int:
    """Compact the parts smaller than ``threshold_bytes`` and return how many were replaced. Rows are unchanged.

    Afterwards each layer has at most one small part, or one per business year. Parts that reach the threshold are
    never reread, so the cost scales with the data loaded since the last compaction, not with the ledger's size.
    The new parts are validated against the old ones, then replace them in a single commit.
    """
    write_batch = LedgerWriteBatch(ledger, same_rows=True)
    replaced_count = 0
    for layer in LAYERS:
        if part_sizes := _find_compaction_candidates(ledger, layer, threshold_bytes):
            df = ledger.read(layer, list(part_sizes))
            # Layers partitioned by year already control their file sizes on write.
            compacted = (
                df
                if layer.yearly
                else df.coalesce(math.ceil(sum(part_sizes.values()) / threshold_bytes))
            )
            if not have_same_rows(write_batch.append(layer, compacted), df):
                raise IncompleteCompactionError(
                    f"the packed {layer.name} rows in {ledger.folder} differ from the old ones"
                )
            write_batch.withdraw(layer, part_sizes)
            replaced_count += len(part_sizes)
    if replaced_count:
        write_batch.commit()
    return replaced_count


def _find_compaction_candidates(
    ledger: Ledger, layer: Layer, threshold_bytes: int
) -> dict[str, int]:
    """Return the size in bytes of each small part that can be merged with at least one other."""
    parts_by_year, candidates = defaultdict(list), {}
    for part in ledger.parts.get(layer.name, []):
        parts_by_year[parse_part_year(part) if layer.yearly else None].append(part)
    for parts in (parts for parts in parts_by_year.values() if len(parts) > 1):
        part_sizes = {
            part: get_folder_size(ledger.spark, f"{ledger.folder}/{layer.name}/{part}")
            for part in parts
        }
        if (
            len(
                small_parts := {
                    part: size
                    for part, size in part_sizes.items()
                    if size < threshold_bytes
                }
            )
            > 1
        ):
            candidates |= small_parts
    return candidates
