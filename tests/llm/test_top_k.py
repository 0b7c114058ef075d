"""The pruned top-k inner product search returns exactly the same results as brute force."""

import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from claimflow.llm import queries, top_k
from claimflow.llm.top_k import top_inner_products
from tests.helpers import assert_same_rows
from tests.llm.corpus import collect_rows, table, write_tables

INTEGERS = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.int64())})
FLOATS = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})


def vectors(embeddings: dict) -> list[dict]:
    return [
        {"vec_id": vec_id, "embedding": vector} for vec_id, vector in embeddings.items()
    ]


def brute_force_top_k(query_vectors: dict, candidates: dict, k: int) -> list[tuple]:
    matches = []
    for query_id, query in query_vectors.items():
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in candidates.items()
            if i != query_id
        ]
        matches += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(matches)


def as_tuples(result) -> list[tuple]:
    return sorted(tuple(row.values()) for row in collect_rows(result))


def run_sql(data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'"
        )
        return connection.sql(queries.TOP_INNER_PRODUCTS_SQL).to_arrow_table()


def test_matches_brute_force_across_shards_and_blocks_with_ties_and_duplicates(spark):
    rng = np.random.default_rng(1)
    samples = (
        rng.normal(size=(900, 8))
        * rng.lognormal(1, 1, (900, 1))
        * np.geomspace(8, 1, 8)
    )
    candidates = dict(enumerate(np.round(samples).astype(int).tolist()))
    candidates |= {i: candidates[3] for i in range(0, 900, 3)} | {
        1: [0] * 8,
        2: [],
        4: [5, -5],
        5: [-1] * 9,
    }
    query_vectors = {i: candidates[i] for i in [*range(8), *range(10, 900, 31)]}
    candidates_df = table(
        spark,
        vectors(candidates) + vectors({3: candidates[3], None: [999] * 8}),
        INTEGERS,
        clashing=True,
    )
    result = top_inner_products(
        table(spark, vectors(query_vectors) * 2, INTEGERS),
        candidates_df,
        4,
        block_size=16,
        shard_size=70,
    )
    assert as_tuples(result) == brute_force_top_k(query_vectors, candidates, 4)


def test_pruned_shards_are_not_shuffled(spark, monkeypatch):
    rng = np.random.default_rng(3)
    samples = rng.normal(size=(2000, 3)) * np.geomspace(10_000, 1, 2000)[:, None]
    candidates = dict(enumerate(np.round(samples).astype(int).tolist()))
    query_vectors = {i: candidates[i] for i in range(0, 2000, 50)}
    shuffle_counts = []
    replicate = top_k._copied_to_blocks
    monkeypatch.setattr(
        top_k,
        "_copied_to_blocks",
        lambda df: shuffle_counts.append(replicate(df).count()) or replicate(df),
    )
    input_dfs = (
        table(spark, vectors(embeddings), INTEGERS)
        for embeddings in (query_vectors, candidates)
    )
    assert as_tuples(
        top_inner_products(*input_dfs, 3, block_size=4, shard_size=100)
    ) == brute_force_top_k(query_vectors, candidates, 3)
    assert sum(shuffle_counts) < 0.25 * len(candidates) * len(query_vectors) / 4


def test_raises_when_scores_could_overflow_long(spark):
    df = table(spark, vectors({0: [2**62, 0], 1: [256, 256]}), INTEGERS)
    with pytest.raises(OverflowError, match="more than a long"):
        top_inner_products(df, df, 1)


def test_skips_invalid_vectors_and_does_not_pad_results_to_k(spark, tmp_path):
    valid = {0: [0.5, -0.25], 50: [-1.0, 0.001], 7: [0.3, 0.3]}
    invalid = {100: None, 150: [None, 1.0], 8: [math.nan, 1.0], 9: [math.inf, 1.0]}
    data_dir = write_tables(tmp_path, embeddings=(vectors(valid | invalid), FLOATS))
    result = queries.nearest_by_inner_product(spark, data_dir)
    assert as_tuples(result) == [
        (0, 1, 7, 4864),
        (0, 2, 50, -32768),
        (50, 1, 7, -19456),
        (50, 2, 0, -32768),
    ]
    assert_same_rows(result, run_sql(data_dir))


def test_matches_reference_sql_on_sample_embeddings(spark, data_root):
    assert_same_rows(
        queries.nearest_by_inner_product(spark, f"{data_root}/sf0.01"),
        run_sql(f"{data_root}/sf0.01"),
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [], FLOATS)
    result = top_inner_products(empty_df, empty_df, 5)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert collect_rows(result) == []


def test_pruning_skips_most_inner_products_without_changing_results(monkeypatch):
    rng = np.random.default_rng(2)
    matrix = (
        rng.normal(size=(5000, 16))
        * np.geomspace(10, 0.1, 16)
        @ np.linalg.qr(rng.normal(size=(16, 16)))[0]
    )
    shard = pa.table(
        {
            "id": range(5000),
            "vector": matrix.tolist(),
            "norm": np.linalg.norm(matrix, axis=1),
        }
    )
    product_counts = []
    compute_products = top_k._products
    monkeypatch.setattr(
        top_k,
        "_products",
        lambda *args: product_counts.append(len(args[1])) or compute_products(*args),
    )

    scan = top_k._Scan(
        np.linalg.svd(matrix, full_matrices=False).Vh.T, head=5, k=1, exclude_own=False
    )
    best = scan.best(shard[:20].append_column("threshold", [[-math.inf] * 20]), shard)
    assert best["score"].to_pylist() == pytest.approx(
        (matrix[:20] @ matrix.T).max(axis=1)
    )
    assert sum(product_counts) < 0.1 * 20 * 5000
