"""Test that the stored Kneser-Ney model's probabilities match an in-memory reference implementation."""

import math
import zlib
from collections import Counter, defaultdict

import pytest

from claimflow.llm import queries
from claimflow.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    score_texts,
    train_language_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    make_document,
    keeps_extra_columns,
    make_documents,
    prose,
    collect_rows,
    read_stored_rows,
    table,
    split_words,
)

START, END = object(), object()


def tokens(text: str | None) -> list:
    return [*split_words(ascii_lower(text)), END]


class ReferenceModel:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.words = Counter(token for text in texts for token in tokens(text))
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for length in range(order, 1, -1):
            self.counts[length - 1] = Counter(
                ngram[1:] for ngram in self.counts[length]
            )
        self.discounts = {
            length: self.estimate(Counter(counts.values()))
            for length, counts in self.counts.items()
        }
        self.totals = Counter()
        self.freed = defaultdict(float)
        for length, counts in self.counts.items():
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discounts[length][min(count, 3)]

    @staticmethod
    def estimate(n: Counter) -> list[float]:
        discounts = [
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
            for k in (1, 2, 3)
            if n[k] and n[k + 1]
        ]
        return [
            0,
            *(
                discounts
                if len(discounts) == 3 and min(discounts) > 0
                else FALLBACK_DISCOUNTS
            ),
        ]

    def grams(self, text: str | None) -> list[tuple]:
        padded = [START] * (self.order - 1) + tokens(text)
        return list(zip(*(padded[shift:] for shift in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        backoff_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / (len(self.words) + 1)
        )
        count = self.counts[len(ngram)][ngram]
        total = self.totals[ngram[:-1]]
        return (
            (
                count
                - self.discounts[len(ngram)][min(count, 3)]
                + self.freed[ngram[:-1]] * backoff_prob
            )
            / total
            if total
            else backoff_prob
        )

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceModel([prose(seed) for seed in range(20)], 3)
    for context in [(START, START), model.grams(prose(0))[5][:2], ("never", "seen")]:
        assert sum(
            model.probability((*context, word)) for word in [*model.words, "unknown"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [2, 4])
def test_scores_match_reference_for_edge_case_long_and_unseen_texts(spark, order):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *[prose(seed % 25) for seed in range(40)],
        "of the " * 3000,
        prose("long", 30_000),
    ]
    eval_texts = [*train_texts, prose("unseen"), "wholly unknown words"]
    model = train_language_model(
        table(spark, make_documents(train_texts)), order=order, shard_tokens=3000
    )
    rows = collect_rows(
        score_texts(
            table(
                spark,
                make_documents(eval_texts) + [make_document(None, "one")] * 2,
                clashing=True,
            ),
            model,
        )
    )
    reference = ReferenceModel(train_texts, order)
    assert (model.train_tokens, model.vocabulary_size) == (
        reference.words.total(),
        len(reference.words),
    )
    assert len(rows) == len(eval_texts) + 2 and keeps_extra_columns(rows)
    assert [row["score"] for row in rows] == pytest.approx(
        [reference.score(row["text"]) for row in rows], rel=1e-9
    )


def test_max_shards_caps_file_count_without_changing_scores(spark, tmp_path):
    train_texts = [prose(seed % 20) for seed in range(50)]
    docs_df = table(spark, make_documents([*train_texts, prose("unseen")]))
    model = train_language_model(
        docs_df.filter("doc_id < 50"),
        order=2,
        folder=str(tmp_path),
        shard_tokens=2,
        max_shards=3,
    )
    assert model.train_tokens > 4000 and len(list(tmp_path.glob("order-[12]/*"))) == 6
    rows = collect_rows(score_texts(docs_df, model))
    reference = ReferenceModel(train_texts, 2)
    assert [row["score"] for row in rows] == pytest.approx(
        [reference.score(row["text"]) for row in rows], rel=1e-9
    )


def test_sample_scores_match_reference_trained_without_held_out_documents(
    spark, data_root
):
    docs = read_stored_rows(f"{data_root}/sf0.001", "documents")
    held_out_ids = {
        doc["doc_id"]
        for doc in docs
        if zlib.crc32(str(doc["doc_id"]).encode()) % 10 == 0
    }
    reference = ReferenceModel(
        [doc["text"] for doc in docs if doc["doc_id"] not in held_out_ids], 3
    )
    result = collect_by_id(queries.kneser_ney_scores(spark, f"{data_root}/sf0.001"))
    total = reference.words.total()
    for doc in docs:
        counts, row = [reference.words[token] for token in tokens(doc["text"])], result[
            doc["doc_id"]
        ]
        expected = (
            doc["doc_id"] in held_out_ids,
            len(counts),
            sum(map(bool, counts)),
            total,
        )
        assert (
            row["held_out"],
            row["n_tokens"],
            row["n_known"],
            row["train_tokens"],
        ) == expected
        base_score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (len(reference.words) + 1)))
            for count in counts
        )
        assert (row["base_score"], row["score"]) == pytest.approx(
            (base_score, reference.score(doc["text"])), rel=1e-9
        )


def test_scoring_with_model_trained_on_empty_input(spark):
    model = train_language_model(table(spark, []))
    assert collect_rows(score_texts(table(spark, []), model)) == []
    (row,) = collect_rows(score_texts(table(spark, make_documents(["a b"])), model))
    assert [
        row[name]
        for name in ("n_tokens", "n_known", "base_score", "score", "perplexity")
    ] == [3, 0, 0, 0, 1]
