"""The quality classifier generalizes to held-out documents."""

import zlib

import numpy as np
import pytest
import xxhash

from claimflow.llm import queries
from claimflow.llm.quality_classifier import (
    FourierFeatures,
    document_statistics,
    fit_quality_model,
    fit_isotonic_curve,
    score_quality,
)
from tests.llm.corpus import (
    LABELS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_document,
    keeps_extra_columns,
    make_documents,
    prose,
    collect_rows,
    read_stored_rows,
    table,
)


def test_held_out_accuracy_and_calibration(spark, data_root):
    result = collect_by_id(queries.kernel_quality_scores(spark, f"{data_root}/sf0.1"))
    assert all(
        row["held_out"] == (zlib.crc32(str(i).encode()) % 3 == 1)
        for i, row in result.items()
    )
    labels = [
        row
        for row in read_stored_rows(f"{data_root}/sf0.1", "labels")
        if result[row["doc_id"]]["held_out"]
    ]
    y_true, scores = np.transpose(
        [(row["quality"], result[row["doc_id"]]["score"]) for row in labels]
    )
    assert (
        np.mean(scores[y_true == 1] >= 0.5) > 0.98
        and np.mean(scores[y_true == 0] < 0.5) > 0.95
    )
    assert np.mean((scores - y_true) ** 2) < 0.015


def test_distributed_ridge_fit_and_calibration_match_reference(spark):
    rng = np.random.default_rng(0)
    # Synthetic texts: the longer the uppercase prefix, the more likely the label is 0.
    texts = [prose(n)[: 4 * n].upper() + prose(n)[4 * n :] for n in range(120)]
    labels = (rng.uniform(0, 120, 120) > np.arange(120)).astype(int)
    labels_df = table(
        spark,
        [{"doc_id": n, "quality": label} for n, label in enumerate(labels.tolist())],
        LABELS,
    )
    model = fit_quality_model(
        table(spark, make_documents(texts)), labels_df, n_features=24, ridge=0.5
    )
    features = model.features(
        np.array([document_statistics(text.encode()) for text in texts])
    )

    def fit_ridge(rows: np.ndarray) -> np.ndarray:
        penalty = np.sqrt(0.5) * np.eye(24, 25)
        return np.linalg.lstsq(
            np.vstack([features[rows], penalty]), np.r_[labels[rows], np.zeros(24)]
        )[0]

    assert model.weights == pytest.approx(fit_ridge(np.arange(120)), abs=1e-6)

    folds = (
        np.array(
            [xxhash.xxh64_intdigest(text.encode(), 42) for text in texts], np.uint64
        ).view(np.int64)
        % 5
    )
    scores = np.array(
        [row @ fit_ridge(folds != fold) for row, fold in zip(features, folds)]
    )
    bins = np.searchsorted(np.linspace(-0.5, 1.5, 199), scores)
    used_bins = np.unique(bins)
    means = {
        (low, high): labels[(low <= bins) & (bins <= high)].mean()
        for low in used_bins
        for high in used_bins[used_bins >= low]
    }
    isotonic = np.array(
        [
            max(
                min(means[a, b] for b in used_bins[used_bins >= bin_id])
                for a in used_bins[used_bins <= bin_id]
            )
            for bin_id in bins
        ]
    )
    assert model.probabilities == pytest.approx(np.unique(isotonic))
    assert model.knots == pytest.approx(
        [scores[isotonic == level].mean() for level in np.unique(isotonic)], abs=1e-6
    )


def test_handles_edge_case_rows_and_labels(spark):
    # Simulate low-quality text with uppercase and exclamation marks.
    texts = [
        prose(n) if n % 3 else prose(n).upper().replace(" ", "!! ") for n in range(90)
    ]
    labels = [{"doc_id": n, "quality": int(n % 3 > 0)} for n in range(60)] * 2
    labels += [
        {"doc_id": None, "quality": 0},
        {"doc_id": 61, "quality": None},
        {"doc_id": 1, "quality": 0},
        {"doc_id": 999, "quality": 0},
    ]
    rows = (
        make_documents([*texts, *EDGE_CASE_TEXTS, prose("long", 200_000)])
        + [make_document(None, texts[70], None)] * 2
    )
    docs = table(spark, rows, clashing=True)
    scored = collect_rows(
        score_quality(
            docs.withColumn("score", docs.lang),
            fit_quality_model(docs, table(spark, labels, LABELS)),
        )
    )
    result = {row["doc_id"]: row for row in scored}
    assert len(scored) == len(rows) and keeps_extra_columns(scored)
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in scored
    )
    assert [result[n]["predicted"] for n in range(60, 90)] == [0, 1, 1] * 10
    assert (result[None]["score"], result[90]["score"]) == pytest.approx(
        (result[70]["score"], result[91]["score"])
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([{"doc_id": 0, "quality": 1}], 1.0)]
)
def test_too_few_labels_give_a_constant_score(spark, labels, score):
    docs = table(spark, make_documents([prose(1), None]))
    model = fit_quality_model(docs, table(spark, labels, LABELS))
    assert [row["score"] for row in collect_rows(score_quality(docs, model))] == [
        score,
        score,
    ]
    assert collect_rows(score_quality(table(spark, []), model)) == []


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 3))
    features = FourierFeatures(
        np.zeros(3),
        np.ones(3),
        rng.normal(size=(3, 20_000)),
        rng.uniform(0, 2 * np.pi, 20_000),
    )
    mapped = features(points)[:, :-1]
    assert mapped @ mapped.T == pytest.approx(
        np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2), abs=0.04
    )


def test_isotonic_calibration_pools_non_monotonic_bins():
    knots, probabilities = fit_isotonic_curve(
        np.array([2, 2, 2, 2]), np.array([0, 2, 4, 6]), np.array([0, 2, 1, 2])
    )
    assert (knots.tolist(), probabilities.tolist()) == ([0, 1.5, 3], [0, 0.75, 1])
