"""Spill and merge sorted, zstd-compressed runs of (pair, document) records.

A run is partitioned by the low bits of the A id into blocks, one per radix bucket. Within a block, records
are sorted by A id, then B id, then document. Equal pairs are therefore adjacent, and each is stored once
with its record count in a separate frame. Counting reads only that frame.
"""

import heapq
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import zstandard

from claimflow.llm.batches import run_bounds
from claimflow.llm.count_blocks import downcast_unsigned
from claimflow.llm.token_groups import ID_BITS, AlignmentLinks

# A record identifies its document by slot, the document's index within the run.
SLOT_BITS = 16
MAX_RADIX_BITS = 63 - 2 * ID_BITS - SLOT_BITS


def spill(links: AlignmentLinks, radix_bits: int) -> Iterator[tuple[bytes, bytes]]:
    """Yield two frames per bucket, in bucket order: its pair counts, and its records' slots and occurrences."""
    keys = links.pairs >> ID_BITS & (1 << radix_bits) - 1
    keys <<= 2 * ID_BITS
    keys |= links.pairs
    keys <<= SLOT_BITS
    keys |= np.repeat(np.arange(len(links.per_text), dtype=np.uint16), links.per_text)
    repeated_links = np.flatnonzero(links.occurrences > 1)
    records, occurrences = np.unique(keys, return_counts=True)
    np.add.at(
        occurrences,
        np.searchsorted(records, keys[repeated_links]),
        links.occurrences[repeated_links] - 1,
    )

    slots = records.astype(np.uint16)
    pairs = records >> SLOT_BITS
    bounds = run_bounds(pairs)
    buckets, pairs = np.divmod(pairs[bounds[:-1]], 1 << 2 * ID_BITS)
    bucket_offsets = np.searchsorted(buckets, np.arange((1 << radix_bits) + 1))
    for start, stop in zip(bucket_offsets, bucket_offsets[1:]):
        bucket_slice = slice(bounds[start], bounds[stop])
        yield _encode_frame(
            pairs[start:stop], np.diff(bounds[start : stop + 1])
        ), _encode_frame(slots[bucket_slice], occurrences[bucket_slice])


def merge(frames: Iterable[bytes]) -> bytes:
    """Combine pair-count frames with a heap-based k-way merge, summing the counts of equal pairs."""
    pairs = array("q")
    doc_counts = array("q")
    prev_pair = None
    for pair, count in heapq.merge(
        *(zip(*map(memoryview, _decode_frame(frame))) for frame in frames)
    ):
        if pair == prev_pair:
            doc_counts[-1] += count
        else:
            pairs.append(prev_pair := pair)
            doc_counts.append(count)
    return _encode_frame(np.array(pairs, np.int64), np.array(doc_counts, np.int64))


class PairCounts:
    """A bucket's fully merged pair counts. Pairs sharing an A id are adjacent, so one pass finds their maximum."""

    def __init__(self, frame: bytes) -> None:
        self.pairs, self.documents = (
            column.astype(np.int64) for column in _decode_frame(frame)
        )
        self.a_ids, self.b_ids = np.divmod(self.pairs, 1 << ID_BITS)
        bounds = run_bounds(self.a_ids)
        self.is_best = self.documents == np.repeat(
            np.maximum.reduceat(self.documents, bounds[:-1]), np.diff(bounds)
        )

    def contributions(
        self, counts_frame: bytes, records_frame: bytes, n_slots: int
    ) -> np.ndarray:
        """Return a block's partial sums per document: the number of best links and the total of all links' counts."""
        (pairs, record_counts), (slots, occurrences) = (
            [column.astype(np.int64) for column in _decode_frame(frame)]
            for frame in (counts_frame, records_frame)
        )
        pair_indices = np.searchsorted(self.pairs, pairs)
        sums = np.zeros((2, n_slots), np.int64)
        for total, pair_values in zip(sums, (self.is_best, self.documents)):
            np.add.at(
                total,
                slots,
                np.repeat(pair_values[pair_indices], record_counts) * occurrences,
            )
        return sums


def _encode_frame(keys: np.ndarray, values: np.ndarray) -> bytes:
    """Compress two columns, delta-encoding the keys. Both are byte-shuffled so that similar bytes are adjacent."""
    keys, values = downcast_unsigned(keys), downcast_unsigned(values)
    keys[1:] -= keys[:-1].copy()
    planes = [
        column.view(np.uint8).reshape(-1, column.itemsize).T.tobytes()
        for column in (keys, values)
    ]
    return bytes([keys.itemsize, values.itemsize]) + zstandard.compress(
        b"".join(planes), level=1
    )


def _decode_frame(frame: bytes) -> tuple[np.ndarray, np.ndarray]:
    key_bytes, value_bytes = frame[:2]
    planes = np.frombuffer(zstandard.decompress(frame[2:]), np.uint8).reshape(
        key_bytes + value_bytes, -1
    )
    deltas, values = (
        np.column_stack(col_planes).view(f"u{len(col_planes)}").ravel()
        for col_planes in np.split(planes, [key_bytes])
    )
    return np.cumsum(deltas, dtype=deltas.dtype), values
