"""Detect and collapse consecutively repeated passages, such as looping model output and keyword spam.

Runs are detected by the suffix automaton in :mod:`claimflow.llm.squares`. Every short word n-gram
inside a run repeats, so an n-gram that is rare in its text separates the runs on either side. Texts are
split at these n-grams without losing any runs, and the automaton scans only the spans between them.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, get, when

from claimflow.llm.batches import (
    lengths_to_offsets,
    run_bounds,
    splitmix64,
    utf8,
    with_fields,
)
from claimflow.llm.squares import maximal_runs
from claimflow.llm.words import Words

_OUTPUT_SCHEMA = "runs array<struct<start: long, length: long, period: long>>, n_dropped_words long, collapsed_text string"
_WINDOW_WORDS = 3
_COUNTERS_PER_WINDOW = 4


@dataclass(frozen=True)
class RunThresholds:
    """Minimum size of a reported run: ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("a run repeats its period at least twice")

    def shortest(self, period: int) -> int:
        return max(self.min_words, self.min_repeats * period)


def find_periodic_runs(
    docs_df: DataFrame, text_col: str = "text", limits: RunThresholds = RunThresholds()
) -> DataFrame:
    """Add each text's periodic ``runs`` and a ``collapsed_text`` that keeps only the first period of each run.

    A run is a maximal span in which words ``period`` positions apart are equal (case-sensitive). Each run
    is reported with its smallest period, a zero-based word offset ``start`` and a ``length``. Runs may
    overlap or be nested, and are sorted by start, then period. The collapsed text omits all words after
    the first period of any run, counted in ``n_dropped_words``, and joins the rest with single spaces.

    Null or empty texts have no runs and collapse to an empty string. All rows are processed, including duplicates
    and rows with null ids; empty input yields empty output. Texts are never truncated and take O(n log n) time.
    Other columns are preserved unless an output column has the same name. No shuffle is required.
    """

    def collapse_batch(texts: pa.Array) -> tuple:
        words = Words.of(texts)
        offsets = lengths_to_offsets(words.per_text)
        keep_mask = np.ones(len(words.positions), bool)
        runs: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
        for text_index, span_start, span_end in _find_candidate_spans(words, limits):
            for start, length, period in maximal_runs(
                words.positions[span_start:span_end].tolist()
            ):
                if length >= limits.shortest(period):
                    runs[text_index].append(
                        (span_start + start - int(offsets[text_index]), length, period)
                    )
                    keep_mask[
                        span_start + start + period : span_start + start + length
                    ] = False
        retained_offsets = lengths_to_offsets(keep_mask)[offsets]
        retained_words = pa.ListArray.from_arrays(
            retained_offsets.astype(np.int32),
            words.spellings.take(words.positions[keep_mask]),
        )
        collapsed_texts = pc.binary_join(retained_words, b" ").view(pa.string())
        return (
            list(map(sorted, runs)),
            words.per_text - np.diff(retained_offsets),
            collapsed_texts,
        )

    return with_fields(
        docs_df, [utf8(text_col)], _OUTPUT_SCHEMA, lambda: collapse_batch
    )


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the highest exact length-to-period ratio (the first on ties), or null if there are none."""

    def max_by_repeats(acc: Column, run: Column) -> Column:
        return when(
            run["length"] * acc["period"] > acc["length"] * run["period"], run
        ).otherwise(acc)

    return aggregate(runs, get(runs, 0), max_by_repeats)


def _find_candidate_spans(
    words: Words, limits: RunThresholds
) -> Iterator[tuple[int, int, int]]:
    """Return (text index, start, end) for each word span whose n-grams are all frequent enough to form a run.

    N-grams are counted by hash. Collisions inflate counts, so they can only lengthen a span.
    """
    ngram_size = min(_WINDOW_WORDS, limits.shortest(1) - 1)
    min_count = min(
        (limits.shortest(period) - ngram_size + 1) // period
        for period in range(1, limits.min_words + ngram_size + 1)
    )
    text_indices = np.repeat(np.arange(len(words.per_text)), words.per_text)
    n_ngrams = max(len(text_indices) - ngram_size + 1, 0)
    hashes = splitmix64(text_indices[:n_ngrams])
    for shift in range(ngram_size):
        hashes = splitmix64(
            hashes + words.positions[shift : shift + n_ngrams].astype(np.uint64)
        )
    buckets = (hashes >> 63 - (_COUNTERS_PER_WINDOW * n_ngrams // 2).bit_length()).view(
        np.int64
    )
    is_frequent = (np.bincount(buckets)[buckets] >= min_count) & (
        text_indices[:n_ngrams] == text_indices[ngram_size - 1 :]
    )
    ngram_starts = np.flatnonzero(is_frequent)
    # Gaps-and-islands key: only consecutive n-grams from the same text share a value.
    bounds = run_bounds(
        ngram_starts - np.arange(len(ngram_starts)) + text_indices[ngram_starts]
    )
    starts = ngram_starts[bounds[:-1]]
    ends = ngram_starts[bounds[1:] - 1] + ngram_size
    is_long_enough = ends - starts >= limits.shortest(1)
    return zip(
        text_indices[starts[is_long_enough]].tolist(),
        starts[is_long_enough].tolist(),
        ends[is_long_enough].tolist(),
    )
