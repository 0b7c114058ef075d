"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) indexed in BK-trees.

When split into blocks, two fingerprints within Hamming distance ``d`` differ in at most ``d`` blocks
(Manku, Jain and Das Sarma, 2007). Each combination of blocks that could match gives a fingerprint one
blocking key, and keys are hash-partitioned into shards. A shard holds one BK-tree (Burkhard and Keller,
1973) per key, which limits a search to likely candidates without missing any match.

The trees are built on the executors and stored as rows of a table. That table is broadcast to the
search tasks if its measured size allows; otherwise a join sends each tree to the tasks that need it.
"""

import io
import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from claimflow.llm.batches import ragged_range, make_row_kernel, utf8, with_fields
from claimflow.operators.components import connected_components
from claimflow.operators.joins import sample_for_skew, unique_column_name, spread_join
from claimflow.sources.parquet import materialize
from claimflow.sources.sizes import is_broadcastable

SHINGLE_SEED = 42
_BITS = 64
_SHINGLES_PER_BATCH = 1 << 16
_VISITS_PER_BATCH = 1 << 18
_TARGET_TREE_SIZE = 64
_MAX_KEYS_PER_FINGERPRINT = 64


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a text's signed 64-bit SimHash by strict majority vote on each bit of its shingles' XXH64 hashes.

    Only A-Z are lowercased. A text shorter than ``shingle_words`` is a single shingle; one with no words returns 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[shift:] for shift in range(width))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SHINGLE_SEED)), np.uint64
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def with_fingerprints(
    docs: DataFrame, text_col: str = "text", shingle_words: int = 3
) -> DataFrame:
    """Add the long column ``fingerprint``."""
    kernel = make_row_kernel(lambda text: (fingerprint(text, shingle_words),))
    return with_fields(docs, [utf8(text_col)], "fingerprint long", kernel)


class Forest(NamedTuple):
    """The BK-trees of one shard. Node ``i`` holds ``values[i]`` and belongs to the tree for ``keys[i]``.

    Nodes are sorted by key, and each key's first node is its root. ``edges`` is also sorted, and holds
    ``parent * 65 + distance`` for the node at the same index in ``children``.
    """

    keys: np.ndarray
    values: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, values: np.ndarray) -> "Forest":
        """Build the trees level by level. The first value to reach an unused edge becomes its child node."""
        order = np.lexsort((values, keys))
        keys = keys[order]
        values = values[order].view(np.uint64)
        parents = np.searchsorted(keys, keys)
        pending = np.flatnonzero(parents != np.arange(len(keys)))
        edge_to = np.full(len(keys), -1)
        while len(pending):
            distances = np.bitwise_count(values[pending] ^ values[parents[pending]])
            edges, first_indices, inverse = np.unique(
                parents[pending] * (_BITS + 1) + distances,
                return_index=True,
                return_inverse=True,
            )
            edge_to[pending[first_indices]] = edges
            parents[pending] = pending[first_indices][inverse]
            pending = np.delete(pending, first_indices)
        children = np.argsort(edge_to)[np.count_nonzero(edge_to < 0) :]
        return cls(keys, values, edge_to[children], children)

    def search(
        self, keys: np.ndarray, values: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (probe, node) indices with equal keys and values within Hamming distance ``radius``."""
        roots = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        probes = np.flatnonzero(self.keys[roots] == keys)
        stack = [(probes, roots[probes])]
        while stack:
            probes, nodes = stack.pop()
            if len(probes) > _VISITS_PER_BATCH:
                stack += zip(np.array_split(probes, 2), np.array_split(nodes, 2))
            elif len(probes):
                distances = np.bitwise_count(
                    values[probes] ^ self.values[nodes]
                ).astype(np.int64)
                yield probes[distances <= radius], nodes[distances <= radius]
                # By the triangle inequality, only children at these distances can lead to a match.
                min_edges = nodes * (_BITS + 1) + np.maximum(distances - radius, 0)
                max_edges = nodes * (_BITS + 1) + np.minimum(distances + radius, _BITS)
                starts = np.searchsorted(self.edges, min_edges)
                counts = np.searchsorted(self.edges, max_edges, side="right") - starts
                stack.append(
                    (
                        np.repeat(probes, counts),
                        self.children[ragged_range(starts, counts)],
                    )
                )

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, *self)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "Forest":
        return cls(*np.load(io.BytesIO(data)).values())


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = 3, shard_size: int = 20_000
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all pairs within ``max_distance`` bits.

    The input must be materialized and have distinct ``fingerprint`` values. A clique yields one edge per
    member rather than one per pair. If a hot key grows a shard beyond twice ``shard_size``, the shard is
    split into pieces, and each piece is searched against itself and all later pieces.
    """
    n_fingerprints = fingerprints.count()
    masks = _key_masks(n_fingerprints, max_distance)
    keys = array(
        *[
            xxhash64(lit(mask), col("fingerprint").bitwiseAND(lit(mask)))
            for mask in masks
        ]
    )
    entries = fingerprints.select("fingerprint", explode(keys).alias("key"))
    entries = entries.withColumn(
        "shard", pmod("key", lit(n_fingerprints * len(masks) // shard_size + 1))
    )

    piece_counts = entries.groupBy("shard").agg(
        ceil(count("*") / (2 * shard_size)).alias("pieces")
    )
    skewed_shards = materialize(piece_counts.filter(col("pieces") > 1))
    entries = spread_join(
        entries, skewed_shards, ["shard"], "left", spread_by="fingerprint"
    ).fillna({"pieces": 1})
    entries = entries.withColumn("piece", pmod(xxhash64("fingerprint"), "pieces"))

    def build_forest(group: pa.Table) -> pa.Table:
        forest = Forest.build(group["key"].to_numpy(), group["fingerprint"].to_numpy())
        return group.select(["shard", "piece", "pieces"])[:1].append_column(
            "forest", [[forest.to_bytes()]]
        )

    def search_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for probes, forest in zip(batch["probes"], batch["forest"]):
                yield _build_spanning_edges(
                    Forest.from_bytes(probes.as_py()),
                    Forest.from_bytes(forest.as_py()),
                    max_distance,
                )

    serialized_forests = entries.groupBy("shard", "piece").applyInArrow(
        build_forest, "shard long, piece long, pieces long, forest binary"
    )
    forests = materialize(serialized_forests)
    target_pieces = explode(sequence("piece", col("pieces") - 1)).alias("piece")
    probes = forests.select("shard", col("forest").alias("probes"), target_pieces)
    forests = broadcast(forests) if is_broadcastable(forests) else forests
    return (
        probes.join(forests, ["shard", "piece"])
        .select("probes", "forest")
        .mapInArrow(search_forests, "a long, b long")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = 20_000,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. Null and empty texts have
    fingerprint 0 and are matched like any other. Rows with a null id are grouped but never supply the group's
    id, so a group with only null ids has a null ``component_id``. Duplicate rows are preserved, and empty
    input gives empty output. Texts are never truncated. Other columns are ignored.
    """
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    fingerprinted = materialize(
        with_fingerprints(texts, "text", shingle_words).drop("text")
    )
    grouped = _with_group_representative(
        fingerprinted, col("id"), max_distance, shard_size
    )
    return grouped.select(
        col("id").alias(id_col), "fingerprint", col("first").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept. Null ids sort last, and the text hash breaks ties.
    Rows with the same id and text are deduplicated to one.

    The documents are joined only to the keys of rows to drop or deduplicate. They are not shuffled if
    those keys are small enough to broadcast, and only exact duplicates are ever aggregated.
    """
    rank_col = unique_column_name("_rank", docs)
    sort_key = struct(
        isnull(id_col).alias("unnamed"),
        col(id_col).alias("id"),
        xxhash64(text_col).alias("text"),
    )
    texts = docs.select(sort_key.alias("rank"), col(text_col).alias("text"))
    fingerprinted = materialize(
        with_fingerprints(texts, "text", shingle_words).drop("text")
    )
    grouped = _with_group_representative(
        fingerprinted, col("rank"), max_distance, shard_size=20_000
    )
    is_representative = col("rank") == col("first")
    key_counts = grouped.groupBy(
        col("rank").alias(rank_col), is_representative.alias("stays")
    ).count()
    excluded_keys = materialize(key_counts.filter(~col("stays") | (col("count") > 1)))
    duplicate_keys = materialize(excluded_keys.filter("stays").select(rank_col))

    ranked = docs.withColumn(rank_col, sort_key)
    sample = sample_for_skew(fingerprinted.select(col("rank").alias(rank_col)))
    result = spread_join(
        ranked, excluded_keys.select(rank_col), [rank_col], "left_anti", sample=sample
    )
    if not duplicate_keys.isEmpty():
        deduplicated = spread_join(
            ranked, duplicate_keys, [rank_col], "left_semi", sample=sample
        ).dropDuplicates([rank_col])
        result = result.unionByName(deduplicated)
    return result.drop(rank_col)


def _with_group_representative(
    fingerprinted: DataFrame, rank: Column, max_distance: int, shard_size: int
) -> DataFrame:
    """Add ``first``, the lowest ``rank`` in each row's group. Identical fingerprints are searched only once."""
    nodes = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min(rank).alias("first"))
    )
    labels = connected_components(
        find_near_duplicate_edges(nodes, max_distance, shard_size)
    ).withColumnRenamed("node", "fingerprint")
    labelled = nodes.join(labels, "fingerprint", "left").withColumn(
        "label", coalesce("label", "fingerprint")
    )
    labelled = materialize(labelled)
    representatives = labelled.groupBy("label").agg(F.min("first").alias("first"))
    assignments = spread_join(
        labelled.drop("first"), representatives, ["label"], spread_by="fingerprint"
    ).drop("label")
    return spread_join(fingerprinted, assignments, ["fingerprint"])


def _key_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``max_distance`` match under at least one.

    More blocks give more masks with more bits each, which keeps the trees small for a larger corpus.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must be between 0 and {_BITS - 1}")
    n_blocks = max_distance + 1
    while (
        n_fingerprints
        > _TARGET_TREE_SIZE * 2 ** (_BITS * (n_blocks - max_distance) / n_blocks)
        and math.comb(n_blocks + 1, max_distance) <= _MAX_KEYS_PER_FINGERPRINT
    ):
        n_blocks += 1
    bounds = [_BITS * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [(1 << high) - (1 << low) for low, high in itertools.pairwise(bounds)]
    masks = map(sum, itertools.combinations(block_masks, n_blocks - max_distance))
    return np.fromiter(masks, np.uint64).view(np.int64).tolist()


def _build_spanning_edges(
    probes: Forest, forest: Forest, radius: int
) -> pa.RecordBatch:
    """Return one edge from each matched fingerprint to the smallest in its component, using union-find."""
    values, inverse = np.unique(
        np.concatenate([probes.values, forest.values]), return_inverse=True
    )
    roots = np.arange(len(values))
    for probe_indices, node_indices in forest.search(
        probes.keys, probes.values, radius
    ):
        left = inverse[probe_indices]
        right = inverse[len(probes.values) + node_indices]
        while (disjoint := roots[left] != roots[right]).any():
            left = roots[left[disjoint]]
            right = roots[right[disjoint]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots != roots[roots]).any():
                roots = roots[roots]
    non_roots = np.flatnonzero(roots != np.arange(len(values)))
    return pa.record_batch(
        {
            "a": values[non_roots].view(np.int64),
            "b": values[roots[non_roots]].view(np.int64),
        }
    )
