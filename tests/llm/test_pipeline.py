"""Each corpus pipeline stage passes its filtered or transformed output to the next stage."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from claimflow.sources.folders import list_names, get_shared_folder
from claimflow.sources.parquet import materialize
from tests.helpers import settings
from tests.llm.corpus import (
    DOCUMENTS,
    LABELS,
    EDGE_CASE_TEXTS,
    make_document,
    make_documents,
    prose,
    collect_rows,
    table,
    split_words,
    write_tables,
)

FOOTER = "Sent from the example press."


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> list[list[dict]]:
    clean = [
        make_document(n, f"{prose(n, 100 + n)}\n{FOOTER}", ["a", "b", None][n % 3])
        for n in range(90)
    ]
    # Simulate low-quality text with uppercase and exclamation marks.
    low_quality = make_documents(
        [prose(n).upper().replace(" ", "!! ") for n in range(100, 130)], first_id=100
    )
    duplicates = [clean[0] | {"doc_id": 200}, clean[0], clean[1] | {"doc_id": None}]
    edge_cases = make_documents(
        [*EDGE_CASE_TEXTS, prose("short", 40)], first_id=300
    ) + [make_document(400, prose("long", 3000), "b") | {"lang": None, "n_chars": None}]
    labels = [
        {"doc_id": n, "quality": int(n < 100 or n > 300)}
        for n in [*range(70), *range(100, 120), 400]
    ]
    data_dir = write_tables(tmp_path_factory.mktemp("data"), labels=(labels, LABELS))

    docs = table(spark, clean + low_quality + duplicates + edge_cases, clashing=True)
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        results.append(collect_rows(docs))
    return results


def ids(rows: list[dict]) -> Counter:
    return Counter(row["doc_id"] for row in rows)


def test_intermediate_stages_return_document_columns(stages):
    assert [list(rows[0]) for rows in stages[:-1]] == [DOCUMENTS.names] * 4


def test_drops_low_quality_and_keeps_clean_documents(stages):
    assert set(range(90)) <= set(ids(stages[0])) and set(ids(stages[0])).isdisjoint(
        range(100, 130)
    )


def test_removes_boilerplate_and_short_texts(stages):
    assert set(ids(stages[1])) - {400} == {*range(90), 200, None}
    cleaned = next(row for row in stages[1] if row["doc_id"] == 5)
    assert (cleaned["text"], cleaned["n_chars"]) == (prose(5, 105), len(prose(5, 105)))


def test_keeps_one_document_per_duplicate_group(stages):
    assert ids(stages[2]) == Counter(set(ids(stages[1])) - {200, None})


def test_source_mix_matches_weights(stages):
    total = sum(len(split_words(row["text"])) for row in stages[2])
    for source, weight in (("a", 1), (None, 3)):
        n_words = sum(
            len(split_words(row["text"]))
            for row in stages[3]
            if row["source"] == source
        )
        assert n_words == pytest.approx(total * weight / 6, abs=200)
    assert max(ids(stages[3]).values()) <= 3


def test_every_mixed_row_is_tokenized_losslessly(stages):
    assert ids(stages[4]) == ids(stages[3])
    assert all(
        row["lossless"] and row["n_tokens"] == len(row["token_ids"]) > 0
        for row in stages[4]
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_isolated_stage_handles_edge_case_rows_with_broadcast_disabled(
    spark, tmp_path, capsys, name
):
    rows = (
        make_documents([*EDGE_CASE_TEXTS, prose("long", 100_000)], None)
        + [make_document(20, prose(20), None)] * 2
    )
    rows += [
        dict.fromkeys(DOCUMENTS.names),
        dict.fromkeys(DOCUMENTS.names) | {"text": prose(21)},
    ]
    docs = table(spark, rows, clashing=True).withColumnsRenamed(
        {"id": "kept", "count": "copies", "key": "predicted"}
    )
    data_dir = write_tables(tmp_path, labels=([], LABELS))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = dict(corpus_pipeline.STAGES)[name](spark, materialize(docs), data_dir)
        result.explain("formatted")
        actual = collect_rows(result)

    expected = {
        "quality_rules": [row for row in rows if len(split_words(row["text"])) >= 50],
        "simhash_near_dedup": list(
            {tuple(split_words(row["text"])): row for row in reversed(rows)}.values()
        ),
        "source_mixing": [row for row in rows if split_words(row["text"])],
    }.get(name, rows)
    if name == "byte_bpe":
        assert ids(actual) == ids(expected) and all(row["lossless"] for row in actual)
    else:
        assert sorted(actual, key=str) == sorted(expected, key=str)
    if name != "simhash_near_dedup":
        assert not re.search("Exchange|Join|Window", capsys.readouterr().out)


def test_empty_corpus_returns_no_tokens_and_cleans_up_intermediate_results(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, documents=([], DOCUMENTS), labels=([], LABELS))
    before = list_names(spark, f"{get_shared_folder(spark)}/claimflow")
    assert collect_rows(corpus_pipeline.run(spark, data_dir)) == []
    assert (
        len(list_names(spark, f"{get_shared_folder(spark)}/claimflow"))
        == len(before) + 1
    )
