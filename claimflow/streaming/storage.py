"""Tables that a stream writes to once per micro-batch.

After a failure, Spark retries the last micro-batch with the same epoch id. Each epoch writes its own folder
and reads only earlier ones, so writes are idempotent: a retry overwrites its first attempt without duplicates.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimflow.sources.folders import create_text, exists, list_names
from claimflow.sources.parquet import read_partitions, write_table

_PART_PREFIX = "epoch="
# Clusters can disable Spark's success marker, so the library also writes its own for each epoch.
_OWN_MARKER = "_COMPLETE"
_SPARK_MARKER = "_SUCCESS"


class EpochTable:
    """A Parquet table partitioned by epoch."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self._spark = spark
        self._folder = folder
        self._schema = schema

    def write(self, epoch: int, df: DataFrame) -> None:
        write_table(
            df.select(self._schema.names), f"{self._folder}/{_PART_PREFIX}{epoch}"
        )
        create_text(
            self._spark, f"{self._folder}/{_PART_PREFIX}{epoch}/{_OWN_MARKER}", ""
        )

    def epochs(self, before: int | None = None) -> list[int]:
        """Return the fully written epochs in ascending order."""
        epochs = sorted(
            int(name.removeprefix(_PART_PREFIX))
            for name in list_names(self._spark, self._folder)
        )
        # An epoch starts only after the previous one has succeeded, so only the last can be incomplete.
        markers = [
            f"{self._folder}/{_PART_PREFIX}{last}/{name}"
            for last in epochs[-1:]
            for name in (_OWN_MARKER, _SPARK_MARKER)
        ]
        if epochs and not any(exists(self._spark, marker) for marker in markers):
            epochs.pop()
        return [epoch for epoch in epochs if before is None or epoch < before]

    def read(self, epochs: list[int] | None = None) -> DataFrame:
        """Read the given epochs, or all fully written epochs by default."""
        partitions = [
            f"{_PART_PREFIX}{epoch}"
            for epoch in (self.epochs() if epochs is None else epochs)
        ]
        return read_partitions(self._spark, self._folder, partitions, self._schema)


class CompactingTable:
    """A table that every epoch appends to and reads, with tiered compaction to keep the partition count low.

    Whenever a tier has ``fan_in`` uncompacted partitions, they are compacted into one partition of the
    next tier, sorted by ``order``. Each row is therefore rewritten only a logarithmic number of times.
    """

    _TIERS = 8

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        order: Sequence[str],
        fan_in: int = 8,
    ):
        folders = [
            folder,
            *[f"{folder}_merged/tier-{tier}" for tier in range(1, self._TIERS)],
        ]
        self._tiers = [
            EpochTable(spark, tier_folder, schema) for tier_folder in folders
        ]
        self._order = order
        self._fan_in = fan_in

    def append(self, epoch: int, df: DataFrame) -> None:
        self._tiers[0].write(epoch, df)
        for (tier, next_tier), prior_epochs in zip(
            pairwise(self._tiers), self._uncovered(before=epoch)
        ):
            if len(prior_epochs) + 1 < self._fan_in:
                break
            next_tier.write(epoch, tier.read([*prior_epochs, epoch]).sort(*self._order))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the epochs earlier than ``before``, or all epochs by default."""
        tier_dfs = [
            tier.read(epochs)
            for tier, epochs in zip(self._tiers, self._uncovered(before))
            if epochs
        ]
        return (
            reduce(DataFrame.union, tier_dfs) if tier_dfs else self._tiers[0].read([])
        )

    def _uncovered(self, before: int | None) -> list[list[int]]:
        """Return each tier's partitions not yet compacted into a higher tier. Each is named after its last epoch."""
        epochs_by_tier, compacted_through = [], -1
        for tier in reversed(self._tiers):
            epochs_by_tier.insert(
                0, [epoch for epoch in tier.epochs(before) if epoch > compacted_through]
            )
            compacted_through = max(epochs_by_tier[0], default=compacted_through)
        return epochs_by_tier


class UpsertTable:
    """A merge-on-read table with one row per key, where the cost of an update is proportional to its size.

    An update writes only the affected keys, and ``merge`` combines each key's rows into one at
    read time. The merged table is periodically written as a new snapshot, which limits the number
    of updates that a read has to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame],
        updates_per_snapshot: int = 20,
    ):
        self._updates = EpochTable(spark, f"{folder}/updates", schema)
        self._snapshots = EpochTable(spark, f"{folder}/snapshots", schema)
        self._merge = merge
        self._updates_per_snapshot = updates_per_snapshot

    def upsert(self, epoch: int, df: DataFrame) -> None:
        self._updates.write(epoch, self._merge(df))
        _, updates = self._parts(before=epoch + 1)
        if len(updates) >= self._updates_per_snapshot:
            self._snapshots.write(epoch, self.read(before=epoch + 1))

    def read(
        self,
        before: int | None = None,
        only: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the current table, or its state before a given epoch. ``only`` filters keys before the merge."""
        snapshot, updates = self._parts(before)
        return self._merge(
            only(self._snapshots.read(snapshot).union(self._updates.read(updates)))
        )

    def _parts(self, before: int | None) -> tuple[list[int], list[int]]:
        snapshot = self._snapshots.epochs(before)[-1:]
        return snapshot, [
            epoch
            for epoch in self._updates.epochs(before)
            if epoch > max(snapshot, default=-1)
        ]
