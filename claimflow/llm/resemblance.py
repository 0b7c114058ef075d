"""Distinguish edited versions of a text from different texts, even when those mostly share a template.

An edit changes a whole line but only a few of its word bigrams, so versions of one text share many bigrams
in lines that differ. Two pages built from the same template share bigrams only in identical lines.

Both overlaps are estimated with one-permutation MinHash (Li, Owen and Zhang, 2012). A text's bigrams are hashed
into bins, and each bin stores two bits of its minimum bigram hash and two bits for the line containing that bigram.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import expr, greatest, least, lit

from claimflow.llm.batches import lengths_to_offsets, splitmix64
from claimflow.llm.lines import Lines

_BIN_BITS = 9
_NUMBERS_PER_PLANE = (1 << _BIN_BITS) // 64
# Bit planes of a sketch: one for bin occupancy, two for the line hash and two for the bigram hash.
_FILLED = 0
_LINE_PLANES = (1, 2)
_PAIR_PLANES = (3, 4)
_EMPTY_BIN = np.iinfo(np.uint32).max
# Smaller differences (about eight words per text, or 3% of two long texts) indicate a byline or date, not new content.
_MIN_NEW_BINS = 16
# Maximum fraction of new bigrams in differing lines for those lines to count as edits of each other.
_MAX_NEW_SHARE_OF_EDITS = 0.7


def sketches(lines: Lines) -> pa.ListArray:
    """Compute one MinHash sketch per text, packed into signed 64-bit integers."""
    prev_hashes = np.roll(lines.word_hashes, 1)
    prev_hashes[lengths_to_offsets(lines.n_words)[:-1][lines.n_words > 0]] = 0
    bigram_hashes = splitmix64(prev_hashes * np.uint64(3) + lines.word_hashes)
    line_bits = (
        splitmix64(bigram_hashes ^ np.repeat(lines.keys.view(np.uint64), lines.n_words))
        & 3
    )
    text_indices = np.repeat(
        np.repeat(np.arange(len(lines.per_text)), lines.per_text), lines.n_words
    )

    min_hashes = np.full((len(lines.per_text), 1 << _BIN_BITS), _EMPTY_BIN, np.uint32)
    bins = text_indices << _BIN_BITS | (bigram_hashes >> 64 - _BIN_BITS).view(np.int64)
    np.minimum.at(
        min_hashes.ravel(), bins, (bigram_hashes << 2 | line_bits).astype(np.uint32)
    )
    planes = [
        min_hashes != _EMPTY_BIN,
        *(min_hashes & 1 << bit == 0 for bit in range(4)),
    ]
    packed = np.packbits(np.hstack(planes), axis=1).view(np.int64)
    return pa.FixedSizeListArray.from_arrays(packed.ravel(), packed.shape[1]).cast(
        pa.list_(pa.int64())
    )


def are_near_duplicates(left: str, right: str, min_resemblance: float) -> Column:
    """Check that two sketched texts share at least ``min_resemblance`` of their bigrams and differ only by edits."""

    def combine_plane(plane: int, operator: str) -> list[str]:
        indices = range(plane * _NUMBERS_PER_PLANE, (plane + 1) * _NUMBERS_PER_PLANE)
        return [f"({left}[{index}] {operator} {right}[{index}])" for index in indices]

    def count_bins(masks: Iterable[str]) -> Column:
        return expr(" + ".join(f"bit_count({mask})" for mask in masks))

    def estimate_mismatches(planes: tuple[int, int]) -> Column:
        parts = zip(
            combine_plane(_FILLED, "&"),
            *(combine_plane(plane, "^") for plane in planes),
        )
        # Scale by 4/3 because a two-bit hash detects only three in four mismatches.
        return (
            count_bins(combine_plane(_FILLED, "^"))
            + count_bins(
                f"{both_filled} & ({low} | {high})" for both_filled, low, high in parts
            )
            * 4
            / 3
        )

    resemblance_limit = (1 - min_resemblance) * count_bins(combine_plane(_FILLED, "|"))
    edit_limit = greatest(
        _MAX_NEW_SHARE_OF_EDITS * estimate_mismatches(_LINE_PLANES), lit(_MIN_NEW_BINS)
    )
    return estimate_mismatches(_PAIR_PLANES) <= least(resemblance_limit, edit_limit)
