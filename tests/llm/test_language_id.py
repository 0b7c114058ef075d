"""Language predictions match a per-trigram reference implementation and generalize to unseen documents."""

import math
import unicodedata
import zlib
from collections import Counter

import numpy as np
import pytest
import regex

from claimflow.llm import language_id, queries
from claimflow.llm.language_id import (
    HypervectorSpace,
    fit_language_profiles,
    identify_languages,
)
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_document,
    keeps_extra_columns,
    make_documents,
    collect_rows,
    read_stored_rows,
    table,
    write_tables,
)

# Synthetic sample sentences.
SAMPLES = {
    "en": "The weather was fine, and they thought that the other children would come with them.",
    "de": "Das Wetter war schön, und sie dachten, dass die anderen Kinder mitkommen würden.",
    "ru": "Погода была хорошая, и они думали, что другие дети пойдут с ними.",
    "zh": "天气很好，他们以为别的孩子也会一起来。",
}


def make_labelled_documents(texts: dict[str | None, str | None]) -> list[dict]:
    return [
        make_document(doc_id, text) | {"lang": lang}
        for doc_id, (lang, text) in enumerate(texts.items())
    ]


def count_trigrams(text: str | None) -> Counter:
    words = regex.findall(
        r"\p{L}[\p{L}\p{M}]*", unicodedata.normalize("NFC", (text or "").lower())
    )
    padded = f" {' '.join(words)} "
    return Counter(padded[start : start + 3] for start in range(len(padded) - 2))


def reference_profile(counts: Counter, space: HypervectorSpace) -> np.ndarray:
    def permute(letter: str, shift: int) -> np.ndarray:
        signs = np.where(
            np.unpackbits(space.letters(np.array([ord(letter)])).view(np.uint8)),
            -1.0,
            1.0,
        )
        return np.roll(signs, 64 * shift)

    profile = sum(
        math.sqrt(n) * permute(a, 2) * permute(b, 1) * permute(c, 0)
        for (a, b, c), n in counts.items()
    )
    return profile / np.linalg.norm(profile)


def test_predictions_match_reference_profiles(spark):
    train_rows = (
        make_labelled_documents(SAMPLES)
        + make_labelled_documents(
            {"en": "One more thing", None: "ignored", "xx": "12 + 3", "yy": None}
        )
        * 2
    )
    model = fit_language_profiles(table(spark, train_rows, clashing=True))
    assert model.languages == ("de", "en", "ru", "zh")
    counts = {
        lang: sum(
            (count_trigrams(doc["text"]) for doc in train_rows if doc["lang"] == lang),
            Counter(),
        )
        for lang in SAMPLES
    }
    prototypes = {
        lang: reference_profile(lang_counts, model.space)
        for lang, lang_counts in counts.items()
    }

    unseen = {
        "THEY WOULD": "en",
        "die anderen": "de",
        "Другие дети": "ru",
        "别的孩子": "zh",
    }
    rows = make_documents(
        [
            *EDGE_CASE_TEXTS,
            *unseen,
            "1 2 3 ?! ½ 😀",
            "x",
            "a1b__c",
            "\u0301x\u0301\u0323 1\u0301 किताब",
        ]
    )
    rows += [make_document(None, "they", None)] * 2
    result = collect_rows(identify_languages(table(spark, rows, clashing=True), model))
    assert len(result) == len(rows) and keeps_extra_columns(result)
    assert {
        row["text"]: row["lang_pred"] for row in result if row["text"] in unseen
    } == unseen
    for row in result:
        if any(map(str.isalpha, row["text"] or "")):
            cosines = {
                lang: reference_profile(count_trigrams(row["text"]), model.space)
                @ prototype
                for lang, prototype in prototypes.items()
            }
            best = max(cosines, key=cosines.get)
            assert (row["lang_pred"], row["score"]) == (
                best,
                pytest.approx(max(cosines[best], 0), abs=1e-5),
            )
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0)


def test_distinct_trigram_vectors_are_nearly_orthogonal():
    profiles = np.array(
        [
            reference_profile(Counter([trigram]), HypervectorSpace())
            for trigram in ("abc", "cba", "abd", "aaa", "好好好")
        ]
    )
    assert np.abs(profiles @ profiles.T - np.eye(5)).max() < 0.1


def test_long_text_is_classified_without_truncation(spark):
    model = fit_language_profiles(table(spark, make_labelled_documents(SAMPLES)))
    text = f"{SAMPLES['en']} " * 2000 + f"{SAMPLES['de']} " * 40_000
    assert (
        collect_rows(identify_languages(table(spark, make_documents([text])), model))[
            0
        ]["lang_pred"]
        == "de"
    )


def test_combining_marks_distinguish_languages_across_normalization_forms(spark):
    # Synthetic languages: each pair differs only in its combining marks.
    train_texts = {
        "i": "किताब मिला",
        "u": "कुतुब मुलु",
        "plain": "ete deja",
        "accented": "été déjà",
    }
    model = fit_language_profiles(table(spark, make_labelled_documents(train_texts)))
    texts = [
        *(unicodedata.normalize("NFD", text) for text in train_texts.values()),
        "\u0301\u0323" * 500_000,
    ]
    result = collect_by_id(
        identify_languages(table(spark, make_documents(texts)), model)
    )
    predictions = [
        (row["lang_pred"], row["score"]) for _, row in sorted(result.items())
    ]
    assert predictions == [
        *((lang, pytest.approx(1, abs=1e-5)) for lang in train_texts),
        ("und", 0),
    ]


def test_ties_are_broken_alphabetically(spark):
    docs = table(spark, make_labelled_documents({"nn": "ja takk", "nb": "ja takk"}))
    assert [
        row["lang_pred"]
        for row in collect_rows(identify_languages(docs, fit_language_profiles(docs)))
    ] == ["nb", "nb"]


def test_held_out_documents_are_classified_without_label_leakage(
    spark, data_root, tmp_path
):
    rows = read_stored_rows(f"{data_root}/sf0.01", "documents")
    held_out = {
        row["doc_id"]: row["lang"]
        for row in rows
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    }
    masked_rows = [
        row | {"lang": "hidden"} if row["doc_id"] in held_out else row for row in rows
    ]
    result = collect_by_id(
        queries.hyperdimensional_languages(
            spark, write_tables(tmp_path, documents=(masked_rows, DOCUMENTS))
        )
    )
    assert {doc_id for doc_id, row in result.items() if row["held_out"]} == set(
        held_out
    )
    assert (
        np.mean(
            [result[doc_id]["lang_pred"] == lang for doc_id, lang in held_out.items()]
        )
        > 0.98
    )
    assert len(result) == len(rows) and all(
        0 <= row["score"] <= 1 for row in result.values()
    )


def test_rejects_too_many_distinct_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 3)
    with pytest.raises(ValueError, match="does not name languages"):
        fit_language_profiles(table(spark, make_labelled_documents(SAMPLES)))


def test_handles_empty_training_and_input_tables(spark):
    model = fit_language_profiles(table(spark, []))
    assert collect_rows(identify_languages(table(spark, []), model)) == []
    (row,) = collect_rows(
        identify_languages(table(spark, make_documents(["some text"])), model)
    )
    assert (row["lang_pred"], row["score"]) == ("und", 0)
