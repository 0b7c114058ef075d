"""Exact top-k inner product search, based on LEMP (Teflioudi et al., 2015) and FEXIPRO (Li et al., 2017).

Vectors are range-partitioned into shards by descending norm. Every query first searches the highest-norm
shard, and its k-th score there is the threshold for pruning later shards. Each shard is also scanned by
descending norm. All vectors are rotated onto the collection's singular vectors, so the leading dimensions
account for most of an inner product and Cauchy-Schwarz bounds the remainder. Exact scores are computed from
the original components, and only for pairs whose upper bound meets the threshold.

Each task holds one query block and one shard. Queries are grouped into blocks by the last shard they need, and
a shard is replicated only to the blocks that need it. Neither side is broadcast or collected.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    sqrt,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from claimflow.llm.apportionment import with_global_rank
from claimflow.llm.batches import sum_over_partitions
from claimflow.sources.parquet import materialize

# Partial inner products use the leading dimensions that cover this fraction of the singular value sum.
_HEAD_SHARE = 0.7
# Bounds are widened by this fraction of the product of the norms, well above any rounding error.
_TOLERANCE = 1e-9
_VECTORS_PER_BATCH = 256
_QUERIES_PER_BATCH = 4096
_BLOCK_BYTES = 32 << 20
_NUMBERS_PER_BATCH = 1 << 20


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null and has no null or non-finite components."""
    all_finite = forall(
        vector, lambda x: coalesce(F.abs(x.cast("double")) < math.inf, lit(False))
    )
    return coalesce(all_finite, lit(False))


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component ``x`` to the integer ``floor(scale * x)``. Invalid vectors become null."""
    return when(
        is_valid_vector(vector),
        transform(vector, lambda x: floor(x.cast("double") * scale)),
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    exclude_own: bool = True,
    block_size: int | None = None,
    shard_size: int = 32_768,
) -> DataFrame:
    """Return the top ``k`` vectors by inner product for each query, as ``query_id``, ``rank``, id and ``score``.

    Ids must be integers, and ties are broken by ascending id. If both inputs hold integer vectors, scores are
    exact longs, and ``OverflowError`` is raised if the product of the norms could overflow a long. Rows with a
    null id or an invalid vector (see :func:`is_valid_vector`) are dropped, shorter vectors are zero-padded, and
    rows are deduplicated. Other columns are ignored, and the result is empty if either input is empty.
    ``exclude_own`` excludes self-matches by id. ``block_size`` defaults to the number of queries that fit in 32 MiB.
    """
    is_integral = all(
        isinstance(df.schema[vector_col].dataType.elementType, IntegralType)
        for df in (queries, vectors)
    )
    numeric_type = "long" if is_integral else "double"

    def prepare_vectors(rows: DataFrame) -> DataFrame:
        rows = rows.filter(col(id_col).isNotNull() & is_valid_vector(col(vector_col)))
        rows = rows.select(
            col(id_col).cast("long").alias("id"),
            col(vector_col).cast(f"array<{numeric_type}>").alias("vector"),
        )
        squared_norm = aggregate(
            "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
        )
        return materialize(rows.distinct().withColumn("norm", sqrt(squared_norm)))

    queries, vectors = prepare_vectors(queries), prepare_vectors(vectors)
    (n_queries, query_dim, max_query_norm), (n_vectors, dim, max_norm) = (
        df.agg(count("*"), F.max(array_size("vector")), F.max("norm")).first()
        for df in (queries, vectors)
    )
    if (
        is_integral
        and (max_query_norm or 0) * (max_norm or 0) * (1 + _TOLERANCE) >= 2**63
    ):
        raise OverflowError(
            f"vectors of the lengths {max_query_norm:.3g} and {max_norm:.3g} can score more than a long holds"
        )
    dim = max(query_dim or 1, dim or 1)
    scan = _Scan.fitted(vectors, dim, k, exclude_own)
    block_size = block_size or _BLOCK_BYTES // (8 * dim + 64) + 1

    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    by_norm = vectors.repartitionByRange(
        max(math.ceil(n_vectors / shard_size), parallelism), desc("norm"), "id"
    )
    # Range boundaries are sampled, so materialize the shard assignment before anything depends on it.
    shards = materialize(by_norm.withColumn("shard", spark_partition_id().cast("long")))
    shard_max_norms = (
        shards.groupBy("shard")
        .agg(F.max("norm").alias("norm"))
        .toArrow()
        .sort_by("shard")
    )
    first_shard = lit(
        shard_max_norms["shard"][0].as_py() if len(shard_max_norms) else 0
    ).cast("long")

    def search_shards(query_df: DataFrame, shard_df: DataFrame) -> DataFrame:
        cogrouped = query_df.groupBy("block", "shard").cogroup(
            _copied_to_blocks(shard_df).groupBy("block", "shard")
        )
        return cogrouped.applyInArrow(
            lambda left, right: scan.best(left, right),
            f"query_id long, id long, score {numeric_type}",
        )

    n_blocks = lit(max(math.ceil(n_queries / block_size), 1))
    initial_cols = {
        "block": pmod(xxhash64("id"), n_blocks),
        "shard": first_shard,
        "threshold": lit(-math.inf),
    }
    first_shard_vectors = shards.filter(col("shard") == first_shard).withColumn(
        "blocks", n_blocks
    )
    candidates = materialize(
        search_shards(queries.withColumns(initial_cols), first_shard_vectors)
    )

    kth_score = when(count("*") >= k, F.min("score").cast("double")).alias("threshold")
    thresholds = candidates.groupBy(col("query_id").alias("id")).agg(kth_score)
    pending = queries.join(thresholds, "id", "left").fillna({"threshold": -math.inf})
    pending = materialize(
        pending.withColumn(
            "last_shard", _make_shard_cutoff(shard_max_norms)("norm", "threshold")
        )
    )
    pending = with_global_rank(
        pending.filter(col("last_shard") > first_shard), desc("last_shard"), col("id")
    )
    pending = pending.withColumn("block", expr(f"rank div {block_size}"))
    shard_ids = explode(sequence(first_shard + 1, "last_shard"))
    # Blocks are ordered by descending last_shard, so the n blocks that need a shard are always the first n.
    block_shards = (
        pending.groupBy("block")
        .agg(F.max("last_shard").alias("last_shard"))
        .withColumn("shard", shard_ids)
    )
    block_counts = materialize(
        block_shards.groupBy("shard").agg(count("*").alias("blocks"))
    )
    candidates = candidates.union(
        search_shards(
            pending.withColumn("shard", shard_ids), shards.join(block_counts, "shard")
        )
    )

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), col("id").alias(id_col), "score"
    ).filter(col("rank") <= k)


def _copied_to_blocks(vectors: DataFrame) -> DataFrame:
    """Replicate each vector for every ``block`` from 0 to ``blocks - 1``. The replicated rows are what gets shuffled."""
    return vectors.withColumn(
        "block", explode(sequence(lit(0).cast("long"), col("blocks") - 1))
    ).drop("blocks")


def _make_shard_cutoff(shard_max_norms: pa.Table) -> Callable[[str, str], Column]:
    """Build a UDF mapping a query's norm and k-th score to the last shard whose max norm could yield that score."""
    shard_ids = np.r_[-1, shard_max_norms["shard"].to_numpy()]
    negated_norms = -shard_max_norms["norm"].to_numpy() * (1 + _TOLERANCE)

    @arrow_udf("long")
    def find_last_shard(norms: pa.Array, thresholds: pa.Array) -> pa.Array:
        required_norms = thresholds.to_numpy().clip(min=0) / norms.to_numpy().clip(
            min=np.finfo(np.float64).tiny
        )
        return pa.array(
            shard_ids[np.searchsorted(negated_norms, -required_norms, side="right")]
        )

    return find_last_shard


@dataclass(frozen=True)
class _Scan:
    rotation: np.ndarray
    head: int
    k: int
    exclude_own: bool

    @classmethod
    def fitted(cls, vectors: DataFrame, dim: int, k: int, exclude_own: bool) -> "_Scan":
        """Fit the rotation by computing the right singular vectors from the Gram matrix summed over partitions."""

        def compute_gram_matrices(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[np.ndarray]:
            for batch in batches:
                matrix = _to_matrix(batch["vector"], dim).astype(np.float64)
                yield (matrix.T @ matrix).ravel()

        eigenvalues, rotation = np.linalg.eigh(
            sum_over_partitions(
                vectors.select("vector"), compute_gram_matrices, dim**2
            ).reshape(dim, -1)
        )
        cumulative = np.cumsum(np.sqrt(eigenvalues[::-1].clip(min=0)))
        return cls(
            rotation[:, ::-1],
            int(np.searchsorted(cumulative, _HEAD_SHARE * cumulative[-1])) + 1,
            k,
            exclude_own,
        )

    def best(self, queries: pa.Table, shard: pa.Table) -> pa.Table:
        """Return each query's top k matches in a shard, among those scoring at least the query's ``threshold``."""
        shard = shard.sort_by([("norm", "descending"), ("id", "ascending")])
        shard_matrix = _to_matrix(shard["vector"].combine_chunks(), len(self.rotation))
        rotated = self._rotated(shard_matrix)
        starts = range(0, max(len(queries), 1), _QUERIES_PER_BATCH)
        batches = (queries[start : start + _QUERIES_PER_BATCH] for start in starts)
        return pa.concat_tables(
            self._search(batch, shard, shard_matrix, *rotated) for batch in batches
        )

    def _search(
        self,
        queries: pa.Table,
        shard: pa.Table,
        shard_matrix: np.ndarray,
        heads: np.ndarray,
        tail_norms: np.ndarray,
    ) -> pa.Table:
        query_ids, query_norms, thresholds = (
            queries[name].to_numpy().copy() for name in ("id", "norm", "threshold")
        )
        ids = shard["id"].to_numpy()
        norms = shard["norm"].to_numpy()
        query_matrix = _to_matrix(
            queries["vector"].combine_chunks(), len(self.rotation)
        )
        query_heads, query_tail_norms = self._rotated(query_matrix)

        top_k = (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0, shard_matrix.dtype),
        )
        for start in range(0, len(ids), _VECTORS_PER_BATCH):
            norm_bounds = query_norms * norms[start]
            active = np.flatnonzero(norm_bounds * (1 + _TOLERANCE) >= thresholds)
            if not len(active):
                break
            batch = slice(start, start + _VECTORS_PER_BATCH)
            upper_bounds = query_heads[active] @ heads[batch].T + np.outer(
                query_tail_norms[active], tail_norms[batch]
            )
            rows, columns = np.nonzero(
                upper_bounds >= (thresholds - _TOLERANCE * norm_bounds)[active, None]
            )
            rows, columns = active[rows], columns + start
            scores = _products(query_matrix, rows, shard_matrix, columns)
            is_candidate = (scores >= thresholds[rows]) & ~(
                self.exclude_own & (query_ids[rows] == ids[columns])
            )
            candidates = (
                rows[is_candidate],
                ids[columns[is_candidate]],
                scores[is_candidate],
            )
            top_k = self._keep_best(
                *map(np.concatenate, zip(top_k, candidates)), thresholds
            )
        return pa.table(
            {"query_id": query_ids[top_k[0]], "id": top_k[1], "score": top_k[2]}
        )

    def _rotated(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rotate each row and return its leading coordinates (head) and the norm of the remaining ones (tail)."""
        rotated = matrix @ self.rotation
        return np.ascontiguousarray(rotated[:, : self.head]), np.linalg.norm(
            rotated[:, self.head :], axis=1
        )

    def _keep_best(
        self,
        rows: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        thresholds: np.ndarray,
    ) -> tuple:
        """Keep each query's top k candidates and raise its threshold in place to the k-th score."""
        order = np.lexsort((ids, -scores, rows))
        ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        kth_indices = order[ranks == self.k - 1]
        top_indices = order[ranks < self.k]
        thresholds[rows[kth_indices]] = scores[kth_indices]
        return rows[top_indices], ids[top_indices], scores[top_indices]


def _products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    n_batches = len(rows) * left.shape[1] // _NUMBERS_PER_BATCH + 1
    batches = zip(np.array_split(rows, n_batches), np.array_split(columns, n_batches))
    return np.concatenate(
        [
            np.einsum("ij,ij->i", left[left_idx], right[right_idx])
            for left_idx, right_idx in batches
        ]
    )


def _to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    values = vectors.flatten().to_numpy()
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dim), values.dtype)
    matrix[np.arange(dim) < lengths[:, None]] = values
    return matrix
