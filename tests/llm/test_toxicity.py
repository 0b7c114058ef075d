"""Obfuscated insults are restored and detected, and clean text is unchanged. All test texts are synthetic."""

import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from claimflow.llm import deobfuscation, queries, toxicity
from claimflow.llm.deobfuscation import TextRestorer, readings, restore_texts
from claimflow.llm.toxicity import fit_toxicity_model, score_toxicity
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

INSULTS = ["idiot", "loser", "stupid", "worthless"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "ID!OT!!": "idiot!!",
    "l0$3r": "loser",
    "s t u p i d": "stupid",
    "l.o.s.e.r.": "loser.",
    "5-t-u-p-1-d": "stupid",
    "stuuuupiiid": "stupid",
    "w0rrrthle55": "worthless",
    "stuupid": "stupid",
    "worrthless": "worthless",
    "s. t. u. p. i. d": "stupid",
    "l  o  s  e  r": "loser",
    "1 - d - 1 - 0 - t": "idiot",
    "stu.pid": "stupid",
    "id--i_ot": "idiot",
    "stu pid": "stupid",
    "worthl ess.": "worthless.",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        f"{prose(n)} {' '.join(rng.sample(INSULTS, 2)) if n % 4 == 0 else ''}"
        for n in range(200)
    ]
    labels = [{"doc_id": n, "toxic": int(n % 4 == 0)} for n in range(200)]
    labels += [
        {"doc_id": None, "toxic": 1},
        {"doc_id": 200, "toxic": None},
        {"doc_id": 201, "toxic": 0},
        labels[0],
    ]
    docs = (
        make_documents([*texts, *EDGE_CASE_TEXTS]) + [make_document(0, texts[0])] * 30
    )
    return fit_toxicity_model(
        table(spark, docs, clashing=True), table(spark, labels, LABELS)
    )


def test_restores_obfuscated_words_and_preserves_clean_text(spark, model):
    clean_texts = [
        "the 1999 price is $100, or 5%!",
        "a b | ending### with$$$",
        prose("clean").lower(),
    ]
    texts = (
        [f"the {obfuscated} there" for obfuscated in OBFUSCATIONS]
        + clean_texts
        + [None]
    )
    result = collect_by_id(
        restore_texts(table(spark, make_documents(texts)), model.spelling)
    )
    assert [result[n]["restored"] for n in range(len(texts))] == [
        *(f"the {word} there" for word in OBFUSCATIONS.values()),
        *clean_texts,
        "",
    ]


def test_preserves_valid_double_letters_and_separators(model):
    text = "a worthless stupid-loser, idiot.loser at 3.14 on 2020-01-02"
    assert TextRestorer(model.spelling).restore(text.encode()) == text


@pytest.mark.parametrize("span", ["1d10t", "l-0-s-3-r", "thhh3e", "a 1 b", "ßßß7"])
def test_decode_finds_minimum_cost_path(model, span):
    def compute_path_cost(path: tuple) -> float:
        total = sum(channel_cost for _, channel_cost in path)
        context = 0
        for character in "".join(candidate for candidate, _ in path) + " ":
            ngram = context * 32 + int(deobfuscation._SYMBOL_OF[ord(character)])
            total = total + model.spelling.costs[ngram]
            context = ngram % 32**3 if ngram % 32 else 0
        return total

    best_path = min(
        itertools.product(*map(readings, f"\n{span}", span)), key=compute_path_cost
    )
    assert TextRestorer(model.spelling).decode(span) == "".join(
        candidate for candidate, _ in best_path
    )


def test_detects_single_obfuscated_insult_at_end_of_text(spark, model):
    toxic = [f"{prose(obfuscated)} {obfuscated}" for obfuscated in OBFUSCATIONS] + [
        f"{prose('long', 200_000)} 1d10t"
    ]
    clean = [*EDGE_CASE_TEXTS, *[prose(("clean", n), 400) for n in range(20)]]
    docs = make_documents(toxic) + [
        make_document(None, text, None) for text in clean * 2
    ]
    rows = collect_rows(score_toxicity(table(spark, docs, clashing=True), model))
    assert len(rows) == len(docs) and keeps_extra_columns(rows)
    assert all(
        row["predicted"]
        == (row["doc_id"] is not None)
        == (row["score"] >= 0.5)
        == bool(row["cues"])
        for row in rows
    )


def test_score_is_noisy_or_of_strongest_cue_per_distinct_word(spark, model):
    hazards = {"idiot ": 0.5, "idio": 0.2, "lose": 1.0, "an ": 0.1}
    texts = [
        *EDGE_CASE_TEXTS,
        "Idiot idiot idiotic, loser losers",
        "close",
        *map(prose, range(10)),
    ]
    custom_model = toxicity.ToxicityModel(model.spelling, hazards, 0.01)
    for row in collect_rows(
        score_toxicity(table(spark, make_documents(texts)), custom_model, restored=True)
    ):
        words = set(re.findall(r"[^\W\d_]+", row["restored"]))
        total = sum(
            max(
                [h for cue, h in hazards.items() if f"{word} ".startswith(cue)],
                default=0,
            )
            for word in words
        )
        assert row["score"] == pytest.approx(1 - math.exp(-0.01 - total))


def test_fit_hazards_matches_naive_greedy_likelihood_search():
    rng = random.Random(1)
    matches = [rng.choices(range(5), k=rng.randrange(3)) for _ in range(400)]
    labels = [
        rng.random() < 0.03 + 0.6 * (0 in cues) + 0.3 * (1 in cues) for cues in matches
    ]

    def log_likelihood(hazards: np.ndarray, leak: float) -> float:
        probabilities = (
            1 - math.exp(-leak - sum(hazards[cue] for cue in cues)) for cues in matches
        )
        return sum(
            math.log(prob if label else 1 - prob)
            for prob, label in zip(probabilities, labels)
        )

    hazards = np.zeros(5)
    while True:
        leak = max(
            toxicity._LEAKS, key=lambda candidate: log_likelihood(hazards, candidate)
        )
        candidates = (
            hazards + step * one_hot
            for one_hot in np.eye(5)
            for step in toxicity._HAZARDS
        )
        best_hazards = max(
            candidates, key=lambda candidate: log_likelihood(candidate, leak)
        )
        if (
            log_likelihood(best_hazards, leak) - log_likelihood(hazards, leak)
            < toxicity._MIN_GAIN
        ):
            break
        hazards = best_hazards
    fitted_hazards, fitted_leak = toxicity._fit_hazards(
        np.array(labels), pa.array(matches), 5
    )
    assert [*fitted_hazards, fitted_leak] == pytest.approx(
        [*hazards, leak]
    ) and hazards.nonzero()[0].tolist() == [0, 1]


def test_drops_only_true_near_duplicates(spark):
    with_footer = [f"{prose(n)} {prose('footer', 30)}" for n in range(200)]
    near_duplicates = [f"{prose('article', 300)} {'x' * n}" for n in range(1, 20)]
    words, sketches = zip(
        *(
            toxicity._extract_example_features(text.lower())
            for text in with_footer + near_duplicates
        )
    )
    examples_df = spark.createDataFrame(
        pa.table({"label": [1] * len(words), "words": words, "sketch": sketches})
    )
    assert toxicity._drop_near_duplicate_examples(examples_df).count() == 201


def test_held_out_accuracy_and_false_correction_rate(spark, data_root, monkeypatch):
    models = []
    monkeypatch.setattr(
        queries,
        "score_toxicity",
        lambda df, model: models.append(model) or score_toxicity(df, model),
    )
    result = collect_by_id(
        queries.restored_toxicity_scores(spark, f"{data_root}/sf0.1")
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in result.items()
    )
    labels = [
        row
        for row in read_stored_rows(f"{data_root}/sf0.1", "labels")
        if result[row["doc_id"]]["held_out"]
    ]
    y_true, y_pred = np.transpose(
        [(row["toxic"], result[row["doc_id"]]["predicted"]) for row in labels]
    )
    assert y_pred[y_true == 1].mean() > 0.9 and y_pred[y_true == 0].mean() < 0.02

    restorer = TextRestorer(models[0].spelling)
    clean_text = "good look coffee address committee worthless"
    assert (
        restorer.restore(f"{clean_text} stu pid w0rthle55".encode())
        == f"{clean_text} stupid worthless"
    )
    texts = [
        row["text"].lower()
        for row in read_stored_rows(f"{data_root}/sf0.01", "documents")
    ]
    term_freqs = [Counter(filter(str.isalpha, text.split())) for text in texts]
    changed = sum(
        (tf - Counter(restorer.restore(doc.encode()).split())).total()
        for tf, doc in zip(term_freqs, texts)
    )
    assert changed / sum(tf.total() for tf in term_freqs) < 0.003


def test_model_fitted_without_labels_predicts_non_toxic(spark):
    model = fit_toxicity_model(table(spark, []), table(spark, [], LABELS))
    assert collect_rows(score_toxicity(table(spark, []), model)) == []
    assert [
        row["predicted"]
        for row in collect_rows(
            score_toxicity(table(spark, make_documents(["idiot", None])), model)
        )
    ] == [0, 0]
