"""SimHash fingerprints match a reference implementation, and tree search matches an all-pairs comparison."""

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from claimflow.llm import queries
from claimflow.llm.simhash import (
    Forest,
    _key_masks,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
)
from claimflow.sources.parquet import materialize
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


def reference_fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = (
            [low if label == high else label for label in labels]
            if low != high
            else labels
        )
    return labels


def brute_force_hamming_pairs(
    values: np.ndarray, radius: int = 3
) -> set[tuple[int, int]]:
    return set(zip(*np.nonzero(np.bitwise_count(values[:, None] ^ values) <= radius)))


def make_clustered_fingerprints(seed: int) -> np.ndarray:
    """Generate random fingerprints, a dense cluster around one, and a chain of neighbours with distant endpoints."""
    rng = np.random.default_rng(seed)
    values = rng.integers(0, 2**64, 200, np.uint64).tolist()
    values += [
        values[0] ^ sum(1 << int(bit) for bit in set(rng.integers(0, 64, 3)))
        for _ in range(300)
    ]
    values += [values[1] ^ (1 << 3 * step) - 1 for step in range(21)]
    return np.unique(np.array(values, np.uint64))


@pytest.mark.parametrize("radius", [0, 3, 9])
def test_tree_search_finds_all_pairs_within_hamming_radius(radius):
    values = make_clustered_fingerprints(radius)
    forest = Forest.from_bytes(
        Forest.build(np.zeros(len(values), np.int64), values.view(np.int64)).to_bytes()
    )
    pairs = [
        pair
        for batch in forest.search(forest.keys, forest.values, radius)
        for pair in zip(*batch)
    ]
    assert len(pairs) == len(set(pairs)) and set(pairs) == brute_force_hamming_pairs(
        forest.values, radius
    )


@pytest.mark.parametrize("count", [10, 10**8, 10**12])
def test_near_duplicates_share_a_blocking_key_at_every_corpus_size(count):
    rng = np.random.default_rng(0)
    differences = [
        sum(1 << int(bit) for bit in rng.choice(64, 3, replace=False))
        for _ in range(2000)
    ]
    assert all(
        any(mask & difference == 0 for mask in _key_masks(count, 3))
        for difference in differences
    )


def test_splitting_oversized_shard_preserves_connected_components(spark):
    values = make_clustered_fingerprints(1)
    signed = values.view(np.int64).tolist()
    fingerprints_df = materialize(
        spark.createDataFrame(pa.table({"fingerprint": signed}))
    )
    edges = [
        (signed.index(row["a"]), signed.index(row["b"]))
        for row in collect_rows(
            find_near_duplicate_edges(fingerprints_df, shard_size=25)
        )
    ]
    assert reference_connected_components(
        len(values), edges
    ) == reference_connected_components(len(values), brute_force_hamming_pairs(values))


def test_groups_exact_duplicates_near_duplicates_and_edge_case_texts(spark, tmp_path):
    original = prose("original", 600).split(" ")
    edited = [
        " ".join(original[:index] + ["edit"] + original[index + 1 :])
        for index in range(0, 500, 10)
    ]
    texts = [
        *edited,
        *EDGE_CASE_TEXTS,
        "ONE",
        *[prose(n % 10) for n in range(30)],
        prose("long", 70_000),
    ]
    result = collect_by_id(
        queries.simhash_groups(
            spark, write_tables(tmp_path, documents=(make_documents(texts), DOCUMENTS))
        )
    )
    values = np.array([reference_fingerprint(text) for text in texts], np.uint64)
    groups = reference_connected_components(
        len(texts), brute_force_hamming_pairs(values)
    )
    assert [
        (result[n]["fingerprint"], result[n]["component_id"]) for n in range(len(texts))
    ] == [(f"{value:016x}", group) for value, group in zip(values.tolist(), groups)]
    assert len(set(groups[:50])) < len(set(values[:50].tolist()))


def test_handles_null_ids_and_duplicate_rows(spark):
    rows = [make_document(7, prose(1))] * 3 + [
        make_document(None, prose(1)),
        make_document(9, prose(1)),
        make_document(7, prose(2)),
    ]
    rows += [make_document(None, prose(3))] * 2 + [
        make_document(4, None),
        make_document(5, ""),
    ]
    docs = table(spark, rows, clashing=True)
    groups = sorted(
        (row["doc_id"] or 0, row["component_id"] or 0)
        for row in collect_rows(find_near_duplicate_groups(docs))
    )
    assert groups == [(0, 0), (0, 0), (0, 7), (4, 4), (5, 4), *[(7, 7)] * 4, (9, 7)]
    deduplicated = collect_rows(drop_near_duplicates(docs))
    assert len(deduplicated) == 4 and keeps_extra_columns(deduplicated)
    assert {(row["doc_id"], row["text"]) for row in deduplicated} == {
        (7, prose(1)),
        (7, prose(2)),
        (None, prose(3)),
        (4, None),
    }


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(find_near_duplicate_groups(table(spark, []))) == []
