"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size token blocks.

The budget is measured in blocks, which are allocated to sources by highest quotient and then to each
source's shards in the same way. A shard treats its documents as a circular sequence in seeded order and
samples its quota of consecutive blocks from a seeded starting block. As a result, each source meets its
target to within about one block, all tokens in a shard are equally likely to be sampled, and at most two
documents per shard are partially sampled.

Planning uses only sizes and hashes. Each shard's sample is defined by two cut points in its sort order,
which tasks look up while scanning the documents, so no text is shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from claimflow.llm.apportionment import apportion_sources, sainte_lague
from claimflow.llm.batches import with_fields
from claimflow.llm.shared_lookup import SharedLookup, build_shared_lookup
from claimflow.operators.joins import spread_join
from claimflow.sources.parquet import materialize

# A single task apportions each source's blocks and holds one row per shard in memory.
MAX_SHARDS_PER_SOURCE = 1 << 16
_SPAN_BOUNDS = ("first", "stop")

# A mapping from source to weight, or a DataFrame of any size with ``source`` and ``weight`` columns.
Weights = Mapping[str | None, float] | DataFrame


@dataclass(frozen=True)
class MixConfig:
    """Sampling settings for a source mix.

    The budget is ``budget_share`` times the total token count, and no document is sampled more than
    ``max_epochs`` times. Blocks hold ``block_tokens`` tokens, or fewer if the smallest target would span
    only a few blocks. ``key_cols`` and ``seed`` determine the document sort order.
    """

    source_col: str = "source"
    key_cols: Sequence[str] = ("doc_id",)
    budget_share: float = 1.0
    max_epochs: int = 3
    block_tokens: int = 16
    shard_documents: int = 2000
    seed: int = 0

    def hashes(self) -> list[Column]:
        """Return columns for a document's ``source`` hash and its seeded sort key, ``order``."""
        return [
            _source_hash(self.source_col),
            xxhash64(lit(self.seed), *self.key_cols).alias("order"),
        ]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan: each source's size, target and shard count, and each shard's cut points."""

    rules: MixConfig
    sources: SharedLookup
    cuts: SharedLookup

    def apply(self, docs: DataFrame) -> DataFrame:
        """Add ``source_size``, ``target``, each row's fractional ``epochs``, and ``copies`` (``epochs`` rounded).

        Only the source and key columns are read. Sources missing from the plan get zeros.
        """
        lookups = self.sources, self.cuts

        def make_kernel():
            find_sources, find_cuts = (lookup.finder() for lookup in lookups)

            def kernel(sources: pa.Array, sort_keys: pa.Array) -> list[np.ndarray]:
                sources, sort_keys = sources.to_numpy(), sort_keys.to_numpy()
                _, source_stats = find_sources(sources)
                found, cut = find_cuts(
                    sources ^ sort_keys % source_stats["shards"].clip(min=1)
                )
                start_fraction, stop_fraction = (
                    (sort_keys < cut[bound])
                    + (sort_keys == cut[bound]) * cut[f"{bound}_part"]
                    for bound in _SPAN_BOUNDS
                )
                epochs = found * (cut["rounds"] + stop_fraction - start_fraction)
                return [
                    source_stats["source_size"],
                    source_stats["target"],
                    epochs,
                    np.floor(epochs + 0.5).astype(np.int32),
                ]

            return kernel

        fields = "source_size long, target double, epochs double, copies int"
        return with_fields(docs, self.rules.hashes(), fields, make_kernel)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    size_col: str = "size",
    rules: MixConfig = MixConfig(),
) -> DataFrame:
    """Add the columns from :meth:`MixPlan.apply` plus ``taken``, the tokens sampled from each row including repeats.

    ``source_size`` and ``target`` are the source's token count and exact share of the budget. For a given
    seed and input, the result does not depend on partitioning.

    A null source is a regular source with the key ``None``. Sources without a weight get a target of 0.
    Null or negative sizes count as 0, and those rows are never sampled. A document of any size is partially
    sampled if a cut point falls inside it. Rows with the same source and key columns are sampled identically.

    Empty input returns no rows. Other columns are preserved unless an output column has the same name.
    """
    size = _tokens(col(size_col))
    mixed = plan_mix(docs, weights, size, rules).apply(docs)
    sampled_tokens = F.round(col("epochs") * size).cast("long")
    return mixed.withColumns(
        {"taken": sampled_tokens, "copies": when(size > 0, col("copies")).otherwise(0)}
    )


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``epoch`` column."""
    return mixed.filter(col("copies") > 0).withColumn(
        "epoch", explode(sequence(lit(0), col("copies") - 1))
    )


def plan_mix(
    docs: DataFrame, weights: Weights, size: Column, rules: MixConfig = MixConfig()
) -> MixPlan:
    """Build the sampling plan for :func:`mix_sources`, scanning the documents and evaluating ``size`` only once."""
    sizes = materialize(docs.select(*rules.hashes(), _tokens(size).alias("size")))
    n_shards = least(
        ceil(count("*") / rules.shard_documents), lit(MAX_SHARDS_PER_SOURCE)
    )
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), n_shards.alias("shards")
    )
    sources = sources.join(_build_weight_table(docs, weights), "source", "left").fillna(
        {"weight": 0}
    )
    sources = materialize(
        sources.withColumn("cap", col("source_size") * rules.max_epochs)
    )
    budget = rules.budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    sources, block_size = apportion_sources(sources, budget, rules.block_tokens)
    sources = materialize(sources)

    sharded_docs = spread_join(
        sizes.filter("size > 0"),
        sources.select("source", "shards"),
        ["source"],
        spread_by="order",
    )
    sharded_docs = sharded_docs.withColumn(
        "shard", col("source").bitwiseXOR(pmod("order", "shards"))
    )
    shard_sizes = sharded_docs.groupBy("source", "shard").agg(
        F.sum("size").alias("tokens")
    )
    spans = materialize(
        _compute_shard_spans(
            shard_sizes.join(sources.select("source", "quota"), "source"),
            block_size,
            rules,
        )
    )
    source_stats = sources.select(
        col("source").alias("key"), "source_size", "target", "shards"
    )
    return MixPlan(
        rules,
        build_shared_lookup(source_stats),
        build_shared_lookup(_find_cut_points(sharded_docs, spans)),
    )


def _compute_shard_spans(
    shards: DataFrame, block_size: int, rules: MixConfig
) -> DataFrame:
    """Compute each shard's sampled token range, ``first`` to ``stop``, which may wrap around several times."""

    def apportion(group: pa.Table) -> pa.Table:
        group = group.sort_by("shard")
        tokens = group["tokens"].to_numpy()
        quota = group["quota"][0].as_py()
        max_blocks = -(-tokens * rules.max_epochs // block_size)
        n_blocks = (
            max_blocks if quota is None else sainte_lague(tokens, quota, max_blocks)
        )
        # Truncate the final block at the end of the last allowed epoch.
        sampled_tokens = np.minimum(n_blocks * block_size, tokens * rules.max_epochs)
        return group.select(["shard", "tokens"]).append_column(
            "taken", [sampled_tokens]
        )

    quotas = shards.groupBy("source").applyInArrow(
        apportion, "shard long, tokens long, taken long"
    )
    start = (
        pmod(xxhash64(lit(rules.seed), "shard"), ceil(col("tokens") / block_size))
        * block_size
    )
    return quotas.select(
        "shard", "tokens", start.alias("first"), (start + col("taken")).alias("stop")
    )


def _find_cut_points(sharded_docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each shard's wraparound count (``rounds``), the document at each span bound and its fraction before the cut."""
    preceding_window = (
        Window.partitionBy("shard")
        .orderBy("order")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Aggregate rows with the same sort key first, so duplicates cannot inflate a shard's window partition.
    documents = sharded_docs.groupBy("shard", "order").agg(F.sum("size").alias("size"))
    with_offsets = documents.withColumn(
        "start", coalesce(F.sum("size").over(preceding_window), lit(0))
    ).join(spans, "shard")
    agg_exprs = [first(expr("stop div tokens")).alias("rounds")]
    for bound in _SPAN_BOUNDS:
        fraction = (col(bound) % col("tokens") - col("start")) / col("size")
        contains_cut = (fraction >= 0) & (fraction < 1)
        agg_exprs += [
            F.max(when(contains_cut, col("order"))).alias(bound),
            F.max(when(contains_cut, fraction)).alias(f"{bound}_part"),
        ]
    return (
        with_offsets.groupBy("shard").agg(*agg_exprs).withColumnRenamed("shard", "key")
    )


def _build_weight_table(docs: DataFrame, weights: Weights) -> DataFrame:
    """Return one ``weight`` per ``source`` hash, keeping the maximum for duplicate sources."""
    if not isinstance(weights, DataFrame):
        columns = {
            "source": pa.array(weights, pa.string()),
            "weight": pa.array(weights.values(), pa.float64()),
        }
        weights = docs.sparkSession.createDataFrame(pa.table(columns))
    return weights.groupBy(_source_hash("source")).agg(
        F.max(col("weight").cast("double")).alias("weight")
    )


def _source_hash(column: str) -> Column:
    return xxhash64(col(column).cast("string")).alias("source")


def _tokens(size: Column) -> Column:
    return greatest(size.cast("long"), lit(0))
