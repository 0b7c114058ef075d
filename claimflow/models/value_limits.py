"""Outlier limits for transaction values, computed by iterative sigma clipping on a log scale."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    greatest,
    least,
    lit,
    ln,
    sqrt,
    struct,
    when,
)

from claimflow.operators.joins import spread_join
from claimflow.schemas import TRANSACTION_CLASS
from claimflow.sources.parquet import materialize

# Keep values exactly on a limit, even if floating-point error puts them slightly outside.
_ROUNDING_TOLERANCE = 1e-12


def compute_sigma_clipped_limits(ledger: DataFrame, num_sigmas: float) -> DataFrame:
    """Compute limits at ``num_sigmas`` standard deviations per type and direction, clipping until no outliers remain.

    The ledger is scanned once to count each distinct value. A group's retained values always form a
    single interval, so each iteration only narrows the bounds of the groups that have not converged.
    """
    log_value, count = col("x"), col("count")
    value_counts = materialize(
        ledger.filter(col("conformed_value") > 0)
        .groupBy(*TRANSACTION_CLASS, "conformed_value")
        .count()
        .select(
            struct(*TRANSACTION_CLASS).alias("group"),
            ln("conformed_value").alias("x"),
            count,
        )
    )
    unconverged = materialize(
        value_counts.groupBy("group").agg(
            F.sum(count).alias("all_rows"),
            avg(log_value).alias("mean"),
            F.min(log_value).alias("low"),
            F.max(log_value).alias("high"),
        )
    )
    converged = []
    while not converged or not unconverged.isEmpty():
        group_stats = materialize(
            _sigma_clip_step(value_counts, unconverged, num_sigmas)
        )
        converged.append(
            group_stats.filter("is_settled").withColumn("rounds", lit(len(converged)))
        )
        unconverged = group_stats.filter(~col("is_settled"))

    return reduce(DataFrame.union, converged).select(
        "group.*",
        "rounds",
        "kept_rows",
        (col("all_rows") - col("kept_rows")).alias("removed_rows"),
        exp(col("mean") - col("reach")).alias("lower_limit"),
        exp(col("mean") + col("reach")).alias("upper_limit"),
    )


def _sigma_clip_step(
    value_counts: DataFrame, groups: DataFrame, num_sigmas: float
) -> DataFrame:
    """Compute statistics for the values between each group's ``low`` and ``high``, then tighten those bounds."""
    log_value, count = col("x"), col("count")
    # Centre on the previous mean to keep the variance numerically stable when the values are close together.
    offset = log_value - col("mean")
    mean_offset = F.sum(count * offset) / F.sum(count)
    variance = greatest(
        F.sum(count * offset * offset) / F.sum(count) - mean_offset * mean_offset,
        lit(0.0),
    )
    group_stats = (
        spread_join(value_counts, groups, ["group"], spread_by="x")
        .filter(log_value.between(col("low"), col("high")))
        .groupBy("group", "all_rows")
        .agg(
            F.sum(count).alias("kept_rows"),
            (F.max("mean") + mean_offset).alias("mean"),
            when(F.min(log_value) < F.max(log_value), num_sigmas * sqrt(variance))
            .otherwise(0.0)
            .alias("reach"),
            F.min(log_value).alias("low"),
            F.max(log_value).alias("high"),
        )
    )
    lower_bound = col("mean") - col("reach") - _ROUNDING_TOLERANCE
    upper_bound = col("mean") + col("reach") + _ROUNDING_TOLERANCE
    return group_stats.withColumns(
        {
            "is_settled": (col("reach") == 0)
            | ((col("low") >= lower_bound) & (col("high") <= upper_bound)),
            "low": greatest("low", lower_bound),
            "high": least("high", upper_bound),
        }
    )
