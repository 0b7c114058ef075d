"""Allocate a token budget across sources, as exact targets and as whole blocks using the Sainte-Laguë method."""

import heapq
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
)

from claimflow.operators.joins import spread_join
from claimflow.sources.parquet import materialize

_BISECTIONS = 100
# The block size is chosen so that even the smallest target spans this many blocks.
_MIN_BLOCKS_PER_TARGET = 16
# monotonically_increasing_id() stores the per-partition row index in these low bits and the partition id above them.
_ROW_INDEX_BITS = 33


def sainte_lague(
    weights: Sequence[float],
    seats: int,
    caps: Sequence[int],
    group_sizes: Sequence[int] | None = None,
) -> np.ndarray:
    """Allocate each seat to the highest quotient ``weight / (2 * allocated + 1)`` among parties below their cap.

    Ties go to the earlier party. Zero-weight parties get nothing, even if seats remain. With ``group_sizes``, an
    entry represents several parties with the same weight and cap, and receives their combined seats.
    """
    weights = np.asarray(weights, np.float64)
    group_sizes = (
        np.ones(len(weights), np.int64)
        if group_sizes is None
        else np.asarray(group_sizes, np.int64)
    )
    caps = np.where(weights > 0, np.asarray(caps, np.int64), 0)
    if caps @ group_sizes <= seats:
        return caps * group_sizes

    def allocate_at_scale(scale: float) -> np.ndarray:
        return np.minimum(np.floor(weights * scale + 0.5), caps).astype(np.int64)

    # Binary search for a common divisor that allocates nearly all seats, then assign the rest by highest quotient.
    low = 0.0
    high = float((caps[caps > 0] / weights[caps > 0]).max())
    for _ in range(_BISECTIONS):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if allocate_at_scale(mid) @ group_sizes <= seats else (low, mid)
        )
    allocated = allocate_at_scale(low * (1 - 1e-12))
    heap = [
        (-weights[party] / (2 * allocated[party] + 1), party)
        for party in np.flatnonzero(allocated < caps)
    ]
    heapq.heapify(heap)
    totals = allocated * group_sizes
    remaining = seats - allocated @ group_sizes
    while remaining > 0:
        _, party = heapq.heappop(heap)
        totals[party] += min(group_sizes[party], remaining)
        allocated[party], remaining = (
            allocated[party] + 1,
            remaining - group_sizes[party],
        )
        if allocated[party] < caps[party]:
            heapq.heappush(heap, (-weights[party] / (2 * allocated[party] + 1), party))
    return totals


def apportion_sources(
    df: DataFrame, budget: float, max_block_size: int
) -> tuple[DataFrame, int]:
    """Add ``target`` and ``quota`` to a materialized DataFrame of ``source``, ``weight`` and ``cap``.

    The budget is split by weight, and any excess over a cap is redistributed until no source exceeds its cap.
    Capped sources get their full cap and a null quota. The others share the remaining budget in whole blocks.
    The block size is returned alongside the DataFrame.

    Sources of equal weight have equal quotients, so the driver collects one row per distinct weight, regardless
    of the number of sources.
    """
    spark = df.sparkSession
    weight = col("weight")
    cap = col("cap")
    is_active, n_active = weight > 0, None
    while True:
        aggs = count_if(is_active).alias("members"), F.sum(
            when(is_active, 0).otherwise(cap)
        ).alias("closed")
        groups = (
            df.filter(weight > 0)
            .groupBy("weight")
            .agg(*aggs)
            .toArrow()
            .sort_by([("weight", "descending")])
        )
        weights, counts, capped_tokens = (
            groups[name].to_numpy() for name in ("weight", "members", "closed")
        )
        remaining = max(budget - int(capped_tokens.sum()), 0)
        weight_sum = float(weights @ counts) or 1.0
        if counts.sum() in (0, n_active):
            break
        is_active = is_active & (cap > remaining * weight / weight_sum)
        n_active = counts.sum()

    weights = weights[counts > 0]
    counts = counts[counts > 0]
    smallest_target = remaining * weights.min(initial=weight_sum) / weight_sum
    block_size = int(
        np.clip(smallest_target // _MIN_BLOCKS_PER_TARGET, 1, max_block_size)
    )
    n_blocks = round(remaining / block_size)
    quotas = sainte_lague(weights, n_blocks, -(-n_blocks // counts), counts)
    # A weight group's remainder goes to its first sources, so those ranked before ``lucky`` get one extra block.
    shares = {
        "weight": weights,
        "each": quotas // counts,
        "lucky": np.cumsum(counts) - counts + quotas % counts,
    }
    shares = materialize(spark.createDataFrame(pa.table(shares)))
    active_df = spread_join(
        with_global_rank(df.filter(is_active), weight.desc(), col("source")),
        shares,
        ["weight"],
    )
    quota = col("each") + (col("rank") < col("lucky")).cast("long")
    active_df = active_df.select(
        *df.columns,
        (remaining * weight / weight_sum).alias("target"),
        quota.alias("quota")
    )
    inactive_cols = {
        "target": when(weight > 0, cap).otherwise(0).cast("double"),
        "quota": when(weight <= 0, 0),
    }
    return (
        active_df.unionByName(df.filter(~is_active).withColumns(inactive_cols)),
        block_size,
    )


def with_global_rank(df: DataFrame, *order_by: Column) -> DataFrame:
    """Add a zero-based global ``rank``. The driver collects one count per partition, and no task holds all rows."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("rank", monotonically_increasing_id())
    )
    partition_id = shiftright("rank", _ROW_INDEX_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    return sorted_df.withColumn(
        "rank", lit(list(offsets))[partition_id] + col("rank") % (1 << _ROW_INDEX_BITS)
    )
