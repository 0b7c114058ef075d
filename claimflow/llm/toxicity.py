"""Toxicity scoring on deobfuscated text.

A few words can make a text toxic regardless of its length, so the score is a noisy-OR: each distinct word
that matches a cue has an independent probability of making the text toxic. A cue is a whole word or a word
prefix. Cues and probabilities are learned from labels; there is no built-in word list.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    avg,
    broadcast,
    col,
    get,
    greatest,
    log,
    struct,
    xxhash64,
)

from claimflow.llm.batches import (
    broadcast_model,
    make_row_kernel,
    splitmix64,
    slices,
    utf8,
    with_fields,
)
from claimflow.llm.deobfuscation import (
    RESTORE_BATCH_BYTES,
    TextRestorer,
    SpellingModel,
    mask_non_letters,
    train_spelling_model,
)
from claimflow.llm.labels import get_consistent_labels
from claimflow.sources.parquet import materialize

# A cue with a trailing space matches a whole word.
_PREFIX_LENGTHS = range(4, 9)
# Two examples are near-duplicates if they share at least half of their bottom-k shingle hashes.
_COPY_SHINGLE_WORDS = 5
_SKETCH_HASHES = 64
_MIN_SHARED_HASHES = 0.5
# Search grids for the cue probability and the leak probability (no cue matches), stored as -log(1 - p).
_HAZARDS = -np.log1p(-np.array([0.15, 0.3, 0.45, 0.6, 0.75, 0.9, 0.97]))
_LEAKS = -np.log1p(-np.geomspace(0.002, 0.45, 24))
# Minimum log-likelihood gain for a cue, either over the cues already selected or over a model with no cues.
_MIN_GAIN, _MIN_GAIN_ALONE = 5.0, 9.0


@dataclass(frozen=True)
class ToxicityModel:
    spelling: SpellingModel
    hazards: dict[str, float]
    leak: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_examples: int = 40_000,
) -> ToxicityModel:
    """Train the spelling model on all ``docs`` and learn the cues from the labelled ones.

    At most ``max_examples`` labels are sampled by id hash, which bounds the broadcast size and driver memory.
    Every cue with enough evidence is evaluated. See :func:`get_consistent_labels` for how labels are cleaned.
    Exact and near-duplicate texts are deduplicated. With no toxic examples, every score is close to 0.
    """
    spelling = train_spelling_model(docs, text_col)
    load_spelling = broadcast_model(docs.sparkSession, spelling)
    sampled = materialize(
        get_consistent_labels(labels, id_col, label_col)
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
    )
    labelled = docs.select(col(id_col).alias("id"), col(text_col).alias("text")).join(
        broadcast(sampled), "id"
    )

    def make_feature_kernel():
        restorer = TextRestorer(load_spelling())
        return lambda texts: zip(
            *map(_extract_example_features, restorer.restore_all(texts.to_pylist()))
        )

    examples = with_fields(
        labelled,
        [utf8("text")],
        "words string, sketch array<long>",
        make_feature_kernel,
        RESTORE_BATCH_BYTES,
    )
    examples = _drop_near_duplicate_examples(
        materialize(examples.select("label", "words", "sketch").distinct())
    )
    candidates = _select_candidate_cues(examples)

    def make_matching_kernel():
        matcher = _CueMatcher(candidates)
        return make_row_kernel(
            lambda words: (
                [cue for matches in matcher.by_word(words) for cue in matches],
            )
        )()

    matched = with_fields(
        examples, [col("words")], "cues array<int>", make_matching_kernel
    )
    matched = matched.select("label", "cues").toArrow()
    hazards, leak = _fit_hazards(
        matched["label"].to_numpy() == 1,
        matched["cues"].combine_chunks(),
        len(candidates),
    )
    return ToxicityModel(
        spelling,
        {cue: float(hazard) for cue, hazard in zip(candidates, hazards) if hazard},
        leak,
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    restored: bool = False,
) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and ``predicted``, which is 1 if ``score >= 0.5``.

    Both depend only on the text, and null or empty text gets the minimum score. ``cues`` lists the matched
    cues. If ``restored`` is true, the deobfuscated text is added in a column of that name.

    Every row is scored, including duplicates and rows with a null id, and empty input returns no rows.
    Texts are never truncated. Other columns pass through unless an output column has the same name.
    """
    load_spelling = broadcast_model(docs.sparkSession, model.spelling)
    cues = list(model.hazards)
    hazards = list(model.hazards.values())
    leak = model.leak

    def make_scoring_kernel():
        restorer = TextRestorer(load_spelling())
        matcher = _CueMatcher(cues)

        def score_text(text: str) -> tuple:
            matched = [
                max(matches, key=hazards.__getitem__)
                for matches in matcher.by_word(mask_non_letters(text))
            ]
            score = -np.expm1(-leak - sum(hazards[cue] for cue in matched))
            return (
                score,
                int(score >= 0.5),
                sorted({cues[cue].strip() for cue in matched}),
                *[text] * restored,
            )

        return lambda texts: zip(
            *map(score_text, restorer.restore_all(texts.to_pylist()))
        )

    output_schema = (
        "score double, predicted int, cues array<string>"
        + ", restored string" * restored
    )
    return with_fields(
        docs, [utf8(text_col)], output_schema, make_scoring_kernel, RESTORE_BATCH_BYTES
    )


class _CueMatcher:
    def __init__(self, cues: list[str]) -> None:
        self._lengths = [len(cue) for cue in cues]
        self._automaton = ahocorasick.Automaton()
        for index, cue in enumerate(cues):
            self._automaton.add_word(f" {cue}", index)
        self._automaton.make_automaton()

    def by_word(self, words: str) -> list[list[int]]:
        """Return the matching cue indices for each distinct word that has at least one match."""
        padded = f" {words} "
        matches: dict[str, set[int]] = {}
        for end, cue in self._automaton.iter(padded) if self._lengths else ():
            matches.setdefault(
                padded[end + 1 - self._lengths[cue] : padded.index(" ", end)], set()
            ).add(cue)
        return [sorted(cues) for cues in matches.values()]


def _extract_example_features(restored: str) -> tuple[str, np.ndarray]:
    """Return a text's distinct words and a bottom-k sketch of its shingle hashes."""
    words = mask_non_letters(restored).encode().split()
    shingles = hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    for shift in range(1, min(_COPY_SHINGLE_WORDS, len(words))):
        shingles = splitmix64(shingles[:-1]) ^ hashes[shift:]
    return (
        b" ".join(dict.fromkeys(words)).decode(),
        np.unique(shingles.view(np.int64))[:_SKETCH_HASHES],
    )


def _drop_near_duplicate_examples(examples: DataFrame) -> DataFrame:
    """Return ``label`` and ``words``, dropping near-duplicates of the first example in each (MinHash, label) bucket."""
    examples = examples.withColumn("example", xxhash64(*examples.columns))
    bucketed = examples.select(
        "example", "label", "sketch", get("sketch", 0).alias("family")
    )
    canonical = bucketed.groupBy("family", "label").agg(
        F.min(struct("example", "sketch")).alias("first")
    )
    n_shared = array_size(array_intersect("sketch", "first.sketch"))
    is_similar = n_shared >= _MIN_SHARED_HASHES * greatest(
        array_size("sketch"), array_size("first.sketch")
    )
    duplicates = bucketed.join(canonical, ["family", "label"]).filter(
        is_similar & (col("example") != col("first.example"))
    )
    return examples.join(
        materialize(duplicates.select("example")), "example", "left_anti"
    ).select("label", "words")


def _select_candidate_cues(examples: DataFrame) -> list[str]:
    """Select individually predictive cues by the log-likelihood ratio of the documents that contain them."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in slices(batch, 4 << 20)):
            doc_freqs = (Counter(), Counter())
            for label, text in zip(
                chunk["label"].to_pylist(), chunk["words"].to_pylist()
            ):
                words = [f"{word} " for word in text.split()]
                doc_freqs[label].update(
                    {
                        word[:length] for length in _PREFIX_LENGTHS for word in words
                    }.union(words)
                )
            for label, counts in enumerate(doc_freqs):
                cues = pa.array(counts, pa.string())
                doc_counts = pa.array(counts.values(), pa.int64())
                yield pa.record_batch(
                    {
                        "cue": cues,
                        "label": np.full(len(counts), label),
                        "documents": doc_counts,
                    }
                )

    base_rate = examples.agg(avg("label")).first()[0]
    if not base_rate or base_rate == 1:
        return []
    by_cue = examples.mapInArrow(
        count_doc_frequencies, "cue string, label long, documents long"
    ).groupBy("cue")
    counts = by_cue.agg(
        F.sum(col("documents") * col("label")).alias("toxic"),
        F.sum("documents").alias("all"),
    )
    n_toxic = col("toxic")
    n_clean = col("all") - col("toxic")
    rate = (n_toxic + base_rate) / (col("all") + 1)
    evidence = n_toxic * log(rate / base_rate) + n_clean * log(
        (1 - rate) / (1 - base_rate)
    )
    predictive_cues = counts.filter(
        (n_toxic > 1) & (rate > base_rate + 0.2 * (1 - base_rate))
    )
    candidates = (
        predictive_cues.withColumn("evidence", evidence)
        .filter(col("evidence") >= _MIN_GAIN)
        .collect()
    )
    candidates.sort(key=lambda row: (-row.evidence, -len(row.cue), row.cue))
    # A prefix that matches exactly the same documents as a longer cue only adds false-positive risk.
    redundant = {
        (row.cue[:length], row.toxic, row.all)
        for row in candidates
        for length in range(len(row.cue))
    }
    return [row.cue for row in candidates if row[:3] not in redundant]


def _fit_hazards(
    labels: np.ndarray, matches: pa.ListArray, n_cues: int
) -> tuple[np.ndarray, float]:
    """Fit cue hazards and the leak from each example's matches, selecting cues greedily by log-likelihood gain."""
    pair_keys = (
        pc.list_parent_indices(matches).to_numpy() * max(n_cues, 1)
        + matches.flatten().to_numpy()
    )
    pair_keys, word_counts = np.unique(pair_keys, return_counts=True)
    examples, cues = np.divmod(pair_keys, max(n_cues, 1))
    total_hazards = np.zeros(len(labels))
    hazards = np.zeros(n_cues)

    def log_likelihood(hazard: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
        return np.where(is_toxic, np.log(-np.expm1(-hazard)), -hazard)

    def fit_leak() -> float:
        return float(
            max(
                _LEAKS,
                key=lambda leak: log_likelihood(total_hazards + leak, labels).sum(),
            )
        )

    def compute_gains() -> np.ndarray:
        current = (total_hazards + fit_leak())[examples]
        baseline = log_likelihood(current, labels[examples])
        deltas = (
            log_likelihood(current + hazard * word_counts, labels[examples]) - baseline
            for hazard in _HAZARDS
        )
        return np.stack([np.bincount(cues, delta, n_cues) for delta in deltas], axis=1)

    initial_gains = gains = compute_gains()
    while n_cues and gains.max() >= _MIN_GAIN:
        cue, hazard_idx = np.unravel_index(gains.argmax(), gains.shape)
        hazards[cue] += _HAZARDS[hazard_idx]
        total_hazards[examples[cues == cue]] += (
            _HAZARDS[hazard_idx] * word_counts[cues == cue]
        )
        gains = compute_gains()
    # Toxic words co-occur, so cues selected early explain away others that are equally predictive.
    is_strong = (initial_gains.max(axis=1) >= _MIN_GAIN_ALONE) & (
        initial_gains.argmax(axis=1) == len(_HAZARDS) - 1
    )
    return np.where(is_strong, np.maximum(hazards, _HAZARDS[-1]), hazards), fit_leak()
