"""Running totals and previous/next values over skewed groups that may be too large for one task.

A window function processes each group in a single task. If any group is too large for that, the rows are
first range-partitioned into slices. The window then runs within each slice, and the carry-over from the
group's other slices is joined in from a summary with a few rows per slice.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from claimflow.sources.parquet import materialize
from claimflow.sources.sizes import get_shuffle_partitions

MAX_GROUP_ROWS = 100_000
_SAMPLED_ROWS_AT_LIMIT = 400
_SLICES_PER_PARTITION = 4
_GROUP, _SLICE = "_group", "_slice"


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[str | Column]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


@dataclass(frozen=True)
class RunningTotal:
    """The sum of ``value`` up to and including the current row. Nulls count as 0."""

    value: Column

    def over(
        self, value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        return F.sum(value).over(_preceding_rows_window(partition_by, order_by))

    def of_slice(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def combine(self, *partials: Column) -> Column:
        return sum(coalesce(partial, lit(0)) for partial in (self.value, *partials))


@dataclass(frozen=True)
class PreviousValue:
    """The last non-null ``value`` before the current row."""

    value: Column

    def over(
        self, value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        return last(value, ignorenulls=True).over(
            _preceding_rows_window(partition_by, order_by)
        )

    def of_slice(self, sort_key: Column) -> Column:
        return max_by(self.value, when(self.value.isNotNull(), sort_key))

    def combine(self, *partials: Column) -> Column:
        return coalesce(*partials)


@dataclass(frozen=True)
class NextValue(PreviousValue):
    """The first non-null ``value`` after the current row."""

    def over(
        self, value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        return last(value, ignorenulls=True).over(
            _preceding_rows_window(partition_by, [desc(c) for c in order_by])
        )

    def of_slice(self, sort_key: Column) -> Column:
        return min_by(self.value, when(self.value.isNotNull(), sort_key))


Scan = RunningTotal | PreviousValue | NextValue


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by the ``order`` columns, which must leave no ties within a group."""

    keys: Sequence[str]
    order: Sequence[str]
    sliced: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        max_group_rows: int = MAX_GROUP_ROWS,
    ) -> "OrderedGroups":
        """Estimate group sizes from a sample of ``df`` to decide whether to slice. Results are the same either way."""
        fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / max_group_rows)
        sample_counts = (
            df.select(xxhash64(*keys).alias(_GROUP))
            .sample(fraction, seed=0)
            .groupBy(_GROUP)
            .count()
        )
        return cls(
            keys,
            order_by,
            sliced=not sample_counts.filter(
                col("count") > max_group_rows * fraction
            ).isEmpty(),
        )

    def scan(self, df: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column for each named scan."""
        if self.sliced:
            return self._scan_slices(df, scans)
        return df.withColumns(
            {
                name: scan.combine(scan.over(scan.value, self.keys, self.order))
                for name, scan in scans.items()
            }
        )

    def _scan_slices(self, df: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        partitioned = df.repartitionByRange(
            get_shuffle_partitions(df) * _SLICES_PER_PARTITION, *self.keys, *self.order
        )
        # Range boundaries are sampled and can change on recomputation, so materialize the slice ids before use.
        slices = materialize(partitioned.withColumn(_SLICE, spark_partition_id()))
        slices = slices.withColumn(_GROUP, struct(*self.keys))

        # Only the last group of a slice can span into the next, so both broadcast tables have at
        # most two rows per slice, regardless of input size.
        last_groups = (
            slices.groupBy(_SLICE).agg(F.max(_GROUP).alias(_GROUP)).drop(_SLICE)
        )
        summaries = (
            slices.join(broadcast(last_groups), _GROUP, "left_semi")
            .groupBy(_GROUP, _SLICE)
            .agg(
                *[
                    scan.of_slice(struct(*self.order)).alias(name)
                    for name, scan in scans.items()
                ]
            )
        )
        carry_over = summaries.select(
            _GROUP,
            _SLICE,
            *[
                scan.over(col(name), [_GROUP], [_SLICE]).alias(f"_{name}")
                for name, scan in scans.items()
            ],
        )
        return slices.join(broadcast(carry_over), [_GROUP, _SLICE], "left").select(
            *df.columns,
            *[
                scan.combine(
                    scan.over(scan.value, [_SLICE, *self.keys], self.order),
                    col(f"_{name}"),
                ).alias(name)
                for name, scan in scans.items()
            ],
        )
