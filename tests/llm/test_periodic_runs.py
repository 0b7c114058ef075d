"""The automaton finds exactly the same runs as a brute-force search over all periods."""

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimflow.llm.periodic_runs import RunThresholds, find_periodic_runs
from claimflow.llm.queries import periodic_run_report
from claimflow.llm.squares import maximal_runs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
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


def reference_runs(
    words: list, min_words: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    """Find runs by brute force, trying periods in ascending order so each run gets its smallest period."""
    ids = np.unique(words, return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        edges = np.flatnonzero(
            np.diff(ids[period:] == ids[:-period], prepend=False, append=False)
        )
        for start, stop in edges.reshape(-1, 2).tolist():
            if stop - start >= period:
                period_by_span.setdefault((start, stop - start + period), period)
    runs = [
        (start, length, q)
        for (start, length), q in period_by_span.items()
        if length >= max(min_words, min_repeats * q)
    ]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def reference_collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return " ".join(word for index, word in enumerate(words) if index not in dropped)


def reference_report(doc_id: int, words: list[str]) -> dict:
    runs = reference_runs(words)
    start, length, period = max(
        runs, key=lambda run: Fraction(run[1], run[2]), default=(None, None, None)
    )
    return {
        "doc_id": doc_id,
        "n_runs": len(runs),
        "start": start,
        "length": length,
        "period": period,
        "exponent_milli": period and 1000 * length // period,
        "runs_sha256": hashlib.sha256(
            "".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()
        ).hexdigest(),
        "collapsed_sha256": hashlib.sha256(
            reference_collapse(words, runs).encode()
        ).hexdigest(),
    }


def nested_loops(seed: int) -> str:
    """Generate synthetic text with overlapping and nested periodic runs."""
    rng, words = random.Random(seed), []
    for _ in range(rng.randint(1, 9)):
        words += rng.choices(["a", "A", "b", "ß"], k=rng.randint(1, 3))
        unit = words[-rng.randint(1, min(len(words), 30)) :]
        words += (unit * 5)[: rng.randint(0, 5 * len(unit))]
    return "".join(word + rng.choice([" ", " ", "\n", "\t "]) for word in words)


def as_tuples(runs: list[dict]) -> list[tuple[int, int, int]]:
    return [(run["start"], run["length"], run["period"]) for run in runs]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.integers(0, 2), max_size=80))
def test_every_run_is_found_once(words):
    assert sorted(maximal_runs(words)) == reference_runs(words, 2, 2)


def test_finds_all_runs_in_fibonacci_word():
    previous, word = [0], [0, 1]
    while len(word) < 2000:
        previous, word = word, word + previous
    assert sorted(maximal_runs(word)) == reference_runs(word, 2, 2)


@pytest.mark.parametrize(
    "limits", [RunThresholds(), RunThresholds(1, 2), RunThresholds(20, 3)]
)
def test_runs_and_collapsed_text_match_reference_with_edge_case_rows(spark, limits):
    rows = make_documents(
        [
            *EDGE_CASE_TEXTS,
            "x x x",
            "x x x",
            "x " * 5,
            "x " * 6,
            "x y " * 4,
            *map(nested_loops, range(400)),
        ]
    )
    rows += [make_document(None, nested_loops(1), None)] * 2
    result = collect_rows(
        find_periodic_runs(table(spark, rows, clashing=True), limits=limits)
    )
    assert len(result) == len(rows) and keeps_extra_columns(result)
    for row in result:
        words = split_words(row["text"])
        runs = reference_runs(words, limits.min_words, limits.min_repeats)
        assert (as_tuples(row["runs"]), row["collapsed_text"]) == (
            runs,
            reference_collapse(words, runs),
        )
        assert row["n_dropped_words"] == len(words) - len(
            split_words(row["collapsed_text"])
        )


def test_long_texts_are_not_truncated(spark):
    unit = " ".join(f"w{n}" for n in range(20_000))
    result = collect_by_id(
        find_periodic_runs(
            table(
                spark,
                make_documents(
                    ["x " * 100_000, f"start {' '.join([unit] * 4)} w0 end"]
                ),
            )
        )
    )
    assert (as_tuples(result[0]["runs"]), result[0]["collapsed_text"]) == (
        [(0, 100_000, 1)],
        "x",
    )
    assert (as_tuples(result[1]["runs"]), result[1]["collapsed_text"]) == (
        [(1, 80_001, 20_000)],
        f"start {unit} end",
    )


def test_report_selects_first_run_with_highest_exponent(spark, data_root):
    tie = "a b " * 6 + "c " * 6
    near_tie = " ".join(
        [
            *split_words(prose(1, 999)) * 4,
            "x",
            *(split_words(prose(2, 1001)) * 5)[:4005],
        ]
    )
    texts = [*EDGE_CASE_TEXTS, tie, near_tie, *map(nested_loops, range(50))]
    rows = read_stored_rows(f"{data_root}/sf0.001", "documents") + make_documents(
        texts, first_id=10**9
    )
    result = collect_by_id(periodic_run_report(table(spark, rows, clashing=True)))
    assert result == {
        row["doc_id"]: reference_report(row["doc_id"], split_words(row["text"]))
        for row in rows
    }
    assert [
        result[10**9 + texts.index(text)]["period"] for text in (tie, near_tie)
    ] == [2, 1001]


def test_output_column_overwrites_existing_column(spark):
    docs = table(spark, make_documents(["x " * 6])).withColumnRenamed("lang", "runs")
    assert as_tuples(collect_rows(find_periodic_runs(docs))[0]["runs"]) == [(0, 6, 1)]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(periodic_run_report(table(spark, []))) == []
