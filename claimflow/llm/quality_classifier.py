"""A quality classifier: kernel ridge regression on document statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, reducing training to a
small linear system whose terms can be aggregated per partition. Isotonic regression on out-of-fold
scores then calibrates the ridge scores to probabilities. All labelled rows are used, and driver
memory usage depends only on the size of the feature map.
"""

import math
import operator
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit, pmod, stddev_pop, xxhash64

from claimflow.llm.batches import slices, sum_over_partitions, utf8, with_fields
from claimflow.llm.labels import get_consistent_labels
from claimflow.llm.words import count_words_in_repeated_windows
from claimflow.operators.joins import spread_join
from claimflow.sources.parquet import materialize

# Character classes used for frequency features. Non-ASCII characters belong to none of them.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&<>=~^_@+\\/",
    "|",
)
_CLASS_OF_BYTE = np.array(
    [
        next(
            (i for i, chars in enumerate(CHARACTER_CLASSES) if chr(b) in chars),
            len(CHARACTER_CLASSES),
        )
        for b in range(256)
    ]
)
N_STATISTICS = len(CHARACTER_CLASSES) + 10

_FOLDS = 5
_SCORE_BINS = 200
_SCORE_RANGE = (-0.5, 1.5)
_MAX_DEVIATIONS = 6.0
_MIN_SPREAD = 0.02
_STATISTICS_BATCH_BYTES = 1 << 18


def document_statistics(text: bytes) -> list[float]:
    """Compute language-independent length, character and repetition statistics for a text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    if not words:
        return [0.0] * N_STATISTICS
    word_counts = Counter(words)
    class_counts = np.bincount(
        _CLASS_OF_BYTE[np.frombuffer(text, np.uint8)], minlength=len(CHARACTER_CLASSES)
    )
    return [
        *np.sqrt(class_counts[: len(CHARACTER_CLASSES)] / len(text)),
        math.log(len(words)),
        math.log(len(text) / len(words)),
        math.log(len(words) / len(lines)),
        len(word_counts) / len(words),
        max(word_counts.values()) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        sum(map(bytes.isalpha, words)) / len(words),
        count_words_in_repeated_windows(words) / len(words),
        1 - len(set(lines)) / len(lines),
        sum(line.rstrip().endswith((b".", b"!", b"?", b'"')) for line in lines)
        / len(lines),
    ]


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose inner products approximate a Gaussian kernel on standardised statistics."""

    mean: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Return the Fourier features of each row, with a constant 1 appended for the intercept."""
        z_scores = np.clip(
            (statistics - self.mean) / self.spread, -_MAX_DEVIATIONS, _MAX_DEVIATIONS
        )
        features = np.cos(z_scores @ self.frequencies + self.phases) * math.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    features: FourierFeatures
    weights: np.ndarray
    # Calibration curve: ridge scores in ascending order and their corresponding probabilities.
    knots: np.ndarray = (0.0,)
    probabilities: np.ndarray = (0.5,)

    def predict(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(
            self.features(statistics) @ self.weights, self.knots, self.probabilities
        )


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    n_features: int = 256,
    bandwidth: float = 6.0,
    ridge: float = 0.03,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model on the labelled documents; see :func:`get_consistent_labels` for label edge cases.

    Duplicate documents each count as an example. With no labelled documents, every score is 0.5; with a single
    class, every score equals that class. ``bandwidth`` is the kernel bandwidth in standard deviations.
    """
    texts_df = docs_df.select(col(id_col).alias("id"), col(text_col).alias("text"))
    # Assign duplicate texts to the same fold to prevent leakage between folds.
    folds_df = texts_df.withColumn("fold", pmod(xxhash64("text"), lit(_FOLDS)))
    statistics_df = with_fields(
        folds_df,
        [utf8("text")],
        "statistics array<double>",
        lambda: _compute_batch_statistics,
    ).drop("text")
    consistent_labels_df = materialize(
        get_consistent_labels(labels_df, id_col, label_col)
    )
    sample_df = texts_df.select("id").sample(0.01, seed=0)
    train_df = materialize(
        spread_join(statistics_df, consistent_labels_df, ["id"], sample=sample_df).drop(
            "id"
        )
    )

    feature_map = _sample_fourier_features(train_df, n_features, bandwidth, seed)
    fold_equations = _build_normal_equations(train_df, feature_map)
    total_equations = fold_equations.sum(axis=0)
    model = QualityModel(feature_map, _solve_ridge(total_equations, ridge))
    out_of_fold_weights = np.stack(
        [_solve_ridge(total_equations - held_out, ridge) for held_out in fold_equations]
    )
    counts, score_sums, positives = _bin_out_of_fold_scores(
        train_df, feature_map, out_of_fold_weights
    )
    if not counts.any():
        return model
    non_empty = counts > 0
    knots, probabilities = fit_isotonic_curve(
        counts[non_empty], score_sums[non_empty], positives[non_empty]
    )
    return replace(model, knots=knots, probabilities=probabilities)


def score_quality(
    docs_df: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, which is 1 when the score is at least 0.5.

    Both depend only on the text. Null or empty texts are scored with all statistics set to 0.

    All rows are processed, including duplicates and rows with null ids; empty input yields empty output.
    Texts are never truncated. Other columns are preserved unless an output column has the same name.
    """

    def score_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        scores = model.predict(np.array(*_compute_batch_statistics(texts)))
        return scores, (scores >= 0.5).astype(np.int32)

    return with_fields(
        docs_df, [utf8(text_col)], "score double, predicted int", lambda: score_batch
    )


def fit_isotonic_curve(
    counts: np.ndarray, score_sums: np.ndarray, positives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the pool adjacent violators algorithm on the bins and return each pool's mean score and positive rate."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([counts, score_sums, positives]):
        while pools and pools[-1][2] * pool[0] >= pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, score_sums, positives = np.transpose(pools)
    return score_sums / counts, positives / counts


def _compute_batch_statistics(texts: pa.Array) -> list[list[list[float]]]:
    return [[document_statistics(text) for text in texts.to_pylist()]]


def _read(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (statistics, labels, folds) arrays for each chunk of training examples."""
    for batch in batches:
        for chunk in slices(batch, _STATISTICS_BATCH_BYTES):
            statistics = (
                chunk["statistics"].flatten().to_numpy().reshape(-1, N_STATISTICS)
            )
            yield statistics, chunk["label"].to_numpy(), chunk["fold"].to_numpy()


def _sample_fourier_features(
    train_df: DataFrame, n_features: int, bandwidth: float, seed: int
) -> FourierFeatures:
    columns = [col("statistics")[i] for i in range(N_STATISTICS)]
    moments = train_df.agg(
        *[
            coalesce(agg_fn(c), lit(0.0))
            for agg_fn in (avg, stddev_pop)
            for c in columns
        ]
    ).first()
    mean, stddev = np.reshape(moments, (2, N_STATISTICS))
    rng = np.random.default_rng(seed)
    frequencies = rng.normal(scale=1 / bandwidth, size=(N_STATISTICS, n_features))
    return FourierFeatures(
        mean,
        stddev.clip(min=_MIN_SPREAD),
        frequencies,
        rng.uniform(0, 2 * math.pi, n_features),
    )


def _build_normal_equations(
    train_df: DataFrame, feature_map: FourierFeatures
) -> np.ndarray:
    """Compute each fold's feature Gram matrix Z'Z, with Z'y appended as the last column."""
    n_weights = len(feature_map.phases) + 1
    shape = (_FOLDS, n_weights, n_weights + 1)

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for statistics, labels, folds in _read(batches):
            augmented = np.column_stack([feature_map(statistics), labels])
            yield np.stack(
                [
                    rows[:, :-1].T @ rows
                    for rows in (augmented[folds == f] for f in range(_FOLDS))
                ]
            ).ravel()

    return sum_over_partitions(
        train_df, compute_partial_sums, math.prod(shape)
    ).reshape(shape)


def _solve_ridge(equations: np.ndarray, ridge: float) -> np.ndarray:
    penalty = np.full(len(equations), ridge)
    penalty[-1] = 1e-9
    return np.linalg.solve(equations[:, :-1] + np.diag(penalty), equations[:, -1])


def _bin_out_of_fold_scores(
    train_df: DataFrame, feature_map: FourierFeatures, weights: np.ndarray
) -> np.ndarray:
    """Return the example count, score sum and positive count for each out-of-fold score bin."""
    bin_edges = np.linspace(*_SCORE_RANGE, _SCORE_BINS - 1)

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for statistics, labels, folds in _read(batches):
            scores = np.einsum("ij,ij->i", feature_map(statistics), weights[folds])
            bins = np.searchsorted(bin_edges, scores)
            yield np.concatenate(
                [
                    np.bincount(bins, weight, _SCORE_BINS)
                    for weight in (None, scores, labels)
                ]
            )

    return sum_over_partitions(train_df, compute_partial_sums, 3 * _SCORE_BINS).reshape(
        3, _SCORE_BINS
    )
