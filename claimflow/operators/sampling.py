"""Deterministic sampling. The same input yields the same sample regardless of row order.

Both samplers filter on a window rank, which lets each task keep only its local top rows before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    least,
    lit,
    ln,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from claimflow.operators.joins import spread_join
from claimflow.sources.parquet import materialize

_RANDOM_BITS = 52


def take_first_rows(
    df: DataFrame, key_columns: Sequence[str], limit: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``limit`` rows per group with a ``row_no``, ordered by ``key_columns``, then all other columns."""
    sort_columns = [
        *key_columns,
        *[name for name in df.columns if name not in (*key_columns, *by)],
    ]
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*sort_columns))
    return df.withColumn("row_no", row_number).filter(col("row_no") <= limit)


def stratified_sample(
    df: DataFrame, strata: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` rows per stratum, adding ``stratum_rows`` and ``weight``.

    Row hashes are sampled first to avoid shuffling full rows. Sampling is then repeated on the
    few rows with a selected hash to resolve hash collisions.
    """
    hashed = df.withColumn("row_hash", xxhash64(lit(seed), *df.columns))
    sampled_hashes = materialize(
        _sample_row_hashes(
            hashed.select(*strata, "row_hash"), strata, sample_size
        ).select("row_hash")
    )
    sampled = _sample_row_hashes(
        spread_join(hashed, sampled_hashes, ["row_hash"], "left_semi"),
        strata,
        sample_size,
    )

    stratum = struct(*strata).alias("stratum")
    stratum_counts = df.groupBy(stratum).agg(count("*").alias("stratum_rows"))
    weight = col("stratum_rows") / least("stratum_rows", lit(sample_size))
    sampled_with_counts = sampled.select("*", stratum).join(stratum_counts, "stratum")
    return sampled_with_counts.select(
        *df.columns, "stratum_rows", weight.alias("weight")
    )


def _sample_row_hashes(
    hashed: DataFrame, strata: Sequence[str], sample_size: int
) -> DataFrame:
    """Select the rows in each stratum with the smallest pseudorandom sort keys, derived from ``row_hash``.

    Duplicate rows share a hash but must be sampled independently, so they are counted and their smallest keys are
    generated directly as order statistics: with n copies left, the gap to the next key is exponential with rate n.
    """
    copy_count = col("count")

    def draw_exponential_gap(rank: Column) -> Column:
        bits = shiftrightunsigned(xxhash64("row_hash", rank), 64 - _RANDOM_BITS)
        return -ln((bits + 0.5) / 2**_RANDOM_BITS) / (copy_count - rank + 1)

    sort_key = aggregate(
        sequence(lit(1), "place"),
        lit(0.0),
        lambda acc, rank: acc + draw_exponential_gap(rank),
    )
    candidates = (
        hashed.groupBy(hashed.columns)
        .count()
        .withColumn(
            "place",
            explode(sequence(lit(1), least(copy_count, lit(sample_size)).cast("int"))),
        )
        .select(*hashed.columns, sort_key.alias("time"))
    )
    return take_first_rows(candidates, ["time"], sample_size, by=strata)
