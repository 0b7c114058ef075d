"""Quality metrics match a reference implementation, and only per-host boilerplate lines are removed."""

import random
import re
from collections import Counter

from claimflow.llm import queries
from claimflow.llm.quality_rules import QualityThresholds, apply_quality_rules
from tests.helpers import settings
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    make_document,
    keeps_extra_columns,
    make_documents,
    prose,
    collect_rows,
    table,
    split_words,
    write_tables,
)


def reference_counts(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    }


def test_counts_and_base_rule_match_reference(spark, tmp_path):
    distinct = [f"w{n}" for n in range(60)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a #b\n \na #b\na #b \n \n<&>|",
        prose(1, 150_000),
        " ".join(distinct[:49]),
        " ".join(distinct[:50]),
    ]
    texts += [
        " ".join(distinct[:45] + distinct[:15]),
        " ".join(distinct[:44] + distinct[:16]),
    ]
    result = collect_by_id(
        queries.line_frequency_rules(
            spark, write_tables(tmp_path, documents=(make_documents(texts), DOCUMENTS))
        )
    )
    for doc_id, text in enumerate(texts):
        expected = reference_counts(text)
        assert {name: result[doc_id][name] for name in expected} == expected
        assert result[doc_id]["kept"] is not expected["base_failed"]
    assert [result[len(texts) - offset]["kept"] for offset in (4, 3, 2, 1)] == [
        False,
        True,
        True,
        False,
    ]


def test_removes_frequent_lines_and_preserves_duplicate_documents(spark):
    banner = "Posted on {} May,  ALL rights reserved"
    legal = prose("legal", 60, per_line=60)
    rows = [
        make_document(i, f"{banner.format(i + 1)}\n{prose(i)}\n\n{legal}")
        for i in range(4)
    ]
    rows += [
        make_document(4, f"{legal.lower()} \n{prose(4, 20)}"),
        make_document(5, legal),
        make_document(6, None),
    ]
    rows += [
        make_document(10 + i, f"{prose(i)}\n{legal}", "at the limit") for i in range(3)
    ]
    rows += [make_document(20 + i, f"{prose(i)}\n{legal}", None) for i in range(4)]
    rows += [make_document(None, prose("copied"))] * 40
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        output_rows = collect_rows(
            apply_quality_rules(table(spark, rows, clashing=True))
        )
    result = {row["doc_id"]: row for row in output_rows}

    assert len(output_rows) == len(rows) and keeps_extra_columns(output_rows)
    assert [
        result[0][name] for name in ("clean_text", "n_removed_lines", "n_removed_words")
    ] == [f"{prose(0)}\n", 2, 67]
    assert [(result[i]["depleted"], result[i]["kept"]) for i in (0, 4, 5, 6)] == [
        (False, True),
        *[(True, False)] * 3,
    ]
    assert result[6]["clean_text"] is None and result[20]["clean_text"] == prose(0)
    assert all(
        result[i]["kept"] and result[i]["clean_text"] == result[i]["text"]
        for i in (10, None)
    )


def test_line_is_removed_only_above_max_line_share(spark):
    rows = make_documents(
        [
            f"{prose(i)}\n{'Often seen' if i < 12 else 'Seen at times' if i < 20 else ''}"
            for i in range(40)
        ]
    )
    result = collect_by_id(
        apply_quality_rules(
            table(spark, rows), limits=QualityThresholds(max_line_share=0.2)
        )
    )
    assert [i for i in range(40) if result[i]["n_removed_lines"]] == list(range(12))


def test_removes_repeated_passage_from_small_and_large_hosts(spark):
    passage = prose("passage", 90, per_line=30)
    rare = prose("rare", 20)
    with_passage = [f"{prose(i, 100)}\n{passage}" for i in range(3)] + [
        f"{passage}\n{prose(3, 55)}"
    ]
    others = [
        f"{prose(('other', i), 60)}\n{rare if i < 3 else ''}" for i in range(3000)
    ]
    rows = make_documents(with_passage + others[:10], "small") + make_documents(
        with_passage + others, "hot", first_id=100
    )
    result = collect_by_id(apply_quality_rules(table(spark, rows)))

    assert sorted(i for i, row in result.items() if row["n_removed_lines"]) == [
        0,
        1,
        2,
        3,
        100,
        101,
        102,
        103,
    ]
    for first_id in (0, 100):
        assert [result[first_id + i]["clean_text"] for i in range(3)] == [
            prose(i, 100) for i in range(3)
        ]
        assert [result[first_id + i]["kept"] for i in range(4)] == [
            True,
            True,
            True,
            False,
        ]


def test_near_duplicates_count_once_toward_line_frequency(spark):
    words = prose("article", 300).split(" ")
    at_limit = "Seen in three documents"
    over_limit = "Seen in four"
    versions = [
        " ".join("edited" if n % 40 == i else word for n, word in enumerate(words))
        for i in range(30)
    ]
    texts = [f"{text}\n{at_limit}" for text in [*versions, prose(0), prose(1)]] + [
        prose(2)
    ]
    rows = make_documents([f"{text}\n{over_limit}" for text in texts])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = collect_by_id(apply_quality_rules(table(spark, rows)))
    assert [
        (result[i]["clean_text"], result[i]["kept"]) for i in range(len(texts))
    ] == [(text, True) for text in texts]


def test_templated_pages_are_not_treated_as_near_duplicates(spark):
    template = prose("template", 400)
    content_words_by_host = {"5%": 21, "10%": 44, "20%": 100, "35%": 215, "50%": 400}
    rows = [
        make_document(
            None, f"{template}\n{prose((host, page), n_words, per_line=25)}", host
        )
        for host, n_words in content_words_by_host.items()
        for page in range(200)
    ]
    outcomes = {
        (row["source"], row["n_removed_words"], row["kept"])
        for row in collect_rows(apply_quality_rules(table(spark, rows)))
    }
    assert outcomes == {(host, 400, host == "50%") for host in content_words_by_host}


def test_large_near_duplicate_groups_keep_their_lines_regardless_of_length(spark):
    def make_near_duplicate(article: str, seed: int) -> str:
        rng = random.Random(seed)
        words = article.split(" ")
        for index in rng.sample(range(len(words)), 1 + seed % (len(words) // 50)):
            words[index] = re.sub(
                r"\w+", "".join(rng.choices("xyz", k=9)), words[index], count=1
            )
        return " ".join(words)

    articles = {
        str(shape): prose("article", *shape)
        for shape in [(60, 6), (300, 8), (300, 60), (2000, 20)]
    }
    rows = [
        make_document(None, make_near_duplicate(text, seed), host)
        for host, text in articles.items()
        for seed in range(1000)
    ]
    assert (
        apply_quality_rules(table(spark, rows))
        .filter("n_removed_lines > 0 OR NOT kept")
        .count()
        == 0
    )


def test_clean_text_and_kept_flag_match_reference(spark):
    rng = random.Random(5)
    boilerplate = [
        "",
        " ",
        "Page 1 of 7",
        "PAGE  2 of 9 ",
        *(prose(("stock", n), 3 + n, per_line=99) for n in range(40)),
    ]
    rows = []
    for doc_id in range(120):
        lines = prose(doc_id, rng.randint(40, 90)).split("\n") + rng.choices(
            boilerplate, k=rng.randint(0, 6)
        )
        rows.append(
            make_document(
                doc_id,
                "\n".join(rng.sample(lines, len(lines))),
                rng.choice(["a", "a", "b", None]),
            )
        )

    def make_line_key(row: dict, line: str) -> tuple:
        return row["source"], *split_words(re.sub("[0-9]", "0", ascii_lower(line)))

    doc_frequency = Counter(
        key
        for row in rows
        for key in {make_line_key(row, line) for line in row["text"].split("\n")}
    )
    result = collect_by_id(apply_quality_rules(table(spark, rows + rows[:30])))
    for row in rows:
        clean = "\n".join(
            line
            for line in row["text"].split("\n")
            if not line.strip() or doc_frequency[make_line_key(row, line)] <= 3
        )
        kept = not reference_counts(row["text"])["base_failed"] and 2 * len(
            split_words(clean)
        ) >= len(split_words(row["text"]))
        assert (result[row["doc_id"]]["clean_text"], result[row["doc_id"]]["kept"]) == (
            clean,
            kept,
        )
    assert (
        len({(row["kept"], row["n_removed_lines"] > 0) for row in result.values()}) == 4
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(apply_quality_rules(table(spark, []))) == []
