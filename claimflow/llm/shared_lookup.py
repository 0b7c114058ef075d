"""Numeric lookup tables keyed by 64-bit hash. Tasks query them map-side, which avoids shuffling text for a join."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

from claimflow.llm.count_blocks import Columns, group_by_shard
from claimflow.llm.stores import mmap_arrays, write_arrays
from claimflow.sources.folders import qualify_uri, create_scratch_folder
from claimflow.sources.parquet import materialize
from claimflow.sources.sizes import is_broadcastable

# Takes an array of keys and returns a mask of those found, plus each column's values (0 for missing keys).
LookupFn = Callable[[np.ndarray], tuple[np.ndarray, Columns]]


@dataclass(frozen=True)
class SharedLookup:
    """A table that is broadcast if it is within Spark's threshold, and otherwise stored as sorted shards.

    Tasks write the shards and memory-map those they need, so a large table never passes through the driver.
    """

    shards: int
    whole: Broadcast | None = None
    folder: str | None = None

    def finder(self) -> LookupFn:
        """Return a lookup function for use within a task. Shards are loaded lazily and cached."""
        load_shard = cache(
            lambda shard: (
                self.whole.value if self.whole else mmap_arrays(self.shard_uri(shard))
            )
        )

        def lookup_keys(keys: np.ndarray) -> tuple[np.ndarray, Columns]:
            found = np.zeros(len(keys), bool)
            values = {
                name: np.zeros(len(keys), column.dtype)
                for name, column in load_shard(0).items()
                if name != "key"
            }
            for shard, rows in group_by_shard(keys % self.shards):
                if len((shard_columns := load_shard(shard))["key"]):
                    positions = np.searchsorted(shard_columns["key"], keys[rows])
                    found[rows] = hits = (
                        shard_columns["key"].take(positions, mode="clip") == keys[rows]
                    )
                    for name, column in values.items():
                        column[rows[hits]] = shard_columns[name][positions[hits]]
            return found, values

        return lookup_keys

    def shard_uri(self, shard: int) -> str:
        return f"{self.folder}/shard-{shard:07d}.arrow"


def build_shared_lookup(df: DataFrame, shard_rows: int = 4_000_000) -> SharedLookup:
    """Build a shared lookup from a DataFrame with a unique long ``key`` and non-null numeric columns."""
    spark, df = df.sparkSession, materialize(df)
    if is_broadcastable(df):
        return SharedLookup(
            1, whole=spark.sparkContext.broadcast(_sorted_columns(df.toArrow()))
        )

    n_shards = max(math.ceil(df.count() / shard_rows), 1)
    lookup = SharedLookup(
        n_shards, folder=qualify_uri(spark, create_scratch_folder(spark))
    )

    def write_shard(group_key: tuple, table: pa.Table) -> pa.Table:
        write_arrays(
            lookup.shard_uri(group_key[0].as_py()),
            **_sorted_columns(table.drop_columns("shard").drop_null()),
        )
        return table.select(["shard"])[:0]

    # Add a placeholder row per shard so that empty shards also get a file.
    sharded = df.withColumn("shard", pmod("key", lit(n_shards)))
    sharded = sharded.unionByName(
        spark.range(n_shards).toDF("shard"), allowMissingColumns=True
    )
    sharded.groupBy("shard").applyInArrow(write_shard, "shard long").collect()
    return lookup


def _sorted_columns(table: pa.Table) -> Columns:
    table = table.sort_by("key")
    return {name: table[name].to_numpy() for name in table.column_names}
