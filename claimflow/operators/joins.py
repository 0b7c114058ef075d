"""Join helpers that mitigate data skew and reduce shuffle size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from claimflow.sources.parquet import materialize
from claimflow.sources.sizes import is_broadcastable, get_shuffle_partitions

# A hot key accounts for at least 1 in 1,000 sampled rows, so there are at most 1,000 hot keys.
_HOT_KEY_ONE_IN = 1000
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_COUNT = 20
SALTS_PER_PARTITION = 4


def spread_join(
    rows: DataFrame,
    others: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str | None = None,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join on ``keys``, salting hot keys in ``rows`` to avoid skew.

    If ``others`` is too large to broadcast, hot keys are detected from a sample of ``rows``. Their rows are
    salted, and the matching rows of ``others`` are replicated once per salt. Pass a representative ``sample``
    if ``rows`` is expensive to compute or is a stream, which cannot be sampled up front.

    The salt is derived from the partition id, which distributes even identical rows, and optionally from the
    ``spread_by`` column for a finer distribution. Neither depends on row order, so a retried task sends each
    row to the same shuffle partition.
    """
    salt_source = (
        spark_partition_id()
        if spread_by is None
        else F.hash(spark_partition_id(), rows[spread_by])
    )
    if sample is None and not rows.isStreaming:
        sample = sample_for_skew(rows.select(*keys))
    # Join keys of different types can compare equal but hash differently, so they are never salted.
    can_salt = (
        sample is not None
        and not is_broadcastable(others)
        and _get_dtypes(rows, keys) == _get_dtypes(others, keys)
    )
    hot_key_hashes = busy_keys(sample, keys) if can_salt else []
    if not hot_key_hashes:
        return rows.join(others, list(keys), how)
    num_salts = when(
        xxhash64(*keys).isin(hot_key_hashes),
        get_shuffle_partitions(rows) * SALTS_PER_PARTITION,
    ).otherwise(1)
    salt_column = unique_column_name("_salt", rows, others)
    salted = rows.withColumn(salt_column, pmod(salt_source, num_salts))
    replicated = others.withColumn(
        salt_column, explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, salt_column], how).drop(salt_column)


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to ``name`` until it does not collide with a column in any of the DataFrames."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def sample_for_skew(rows: DataFrame) -> DataFrame:
    """Sample rows for hot key detection. Query results do not depend on which rows are sampled."""
    return rows.sample(_SAMPLE_FRACTION, seed=0)


def busy_keys(sample: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the ``xxhash64`` of each hot key in the sample."""
    # The rollup adds the total sample size under a null key.
    counts = sample.select(xxhash64(*keys).alias("key")).rollup("key").count()
    top_counts = dict(
        counts.orderBy(desc("count")).limit(_HOT_KEY_ONE_IN + 1).collect()
    )
    threshold = max(top_counts.pop(None, 0) / _HOT_KEY_ONE_IN, _MIN_SAMPLE_COUNT)
    return [key for key, count in top_counts.items() if count >= threshold]


def _get_dtypes(rows: DataFrame, columns: Sequence[str]) -> list[tuple[str, str]]:
    return rows.select(*columns).dtypes


def build_lookup_table(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key, for joining on ``keys`` to a potentially skewed table.

    Spark broadcasts the result if it is small enough. Otherwise adaptive query execution splits the other
    side's skewed partitions, but only if both sides come directly from a shuffle, which a plain
    ``groupBy(keys)`` would prevent. Grouping by a struct of the keys keeps skew join handling available.
    """
    key_struct = struct(*keys).alias("_key")
    grouped = (
        rows.groupBy(key_struct).agg(*aggregates)
        if aggregates
        else rows.select(key_struct).distinct()
    )
    return grouped.select("_key.*", *grouped.columns[1:])


def with_exists_flag(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], flag_name: str
) -> DataFrame:
    """Add a boolean column indicating whether ``others`` has a row with the same keys. Null keys never match."""
    lookup = build_lookup_table(others, keys).withColumn(flag_name, lit(True))
    return spread_join(rows, lookup, keys, "left").select(
        *rows.columns, isnotnull(flag_name).alias(flag_name)
    )


def anti_join_aggregated(
    groups: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``groups``, already aggregated by ``keys``, that have no match in ``others``.

    A left anti join is equivalent, but Spark may push it below the aggregation, where it can send all
    rows for a hot key to one task.
    """
    lookup = others.select(*keys).distinct().withColumn("_found", lit(True))
    return (
        groups.join(lookup, list(keys), "left")
        .filter(isnull("_found"))
        .select(groups.columns)
    )


def with_possible_duplicate_flag(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``may_repeat`` flag that is true for duplicate keys and, rarely, for hash collisions.

    Detection shuffles only one hash per row, and an exact check then has to sort only the few flagged rows.
    """
    hashed = rows.withColumn("_hash", xxhash64(*keys))
    duplicate_hashes = materialize(
        hashed.groupBy("_hash")
        .agg(F.count("*").alias("_rows"))
        .filter(col("_rows") > 1)
    )
    joined = spread_join(hashed, duplicate_hashes, ["_hash"], "left")
    return joined.select(*rows.columns, isnotnull("_rows").alias("may_repeat"))


def find_possible_duplicates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows flagged by :func:`with_possible_duplicate_flag`."""
    return (
        with_possible_duplicate_flag(rows, keys).filter("may_repeat").drop("may_repeat")
    )


def with_column_evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse its value instead of re-evaluating the expression."""
    return rows.select("*", explode(array(value)).alias(name))


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true when all of the columns are non-null."""
    condition = lit(True)
    for name in columns:
        condition &= col(name).isNotNull()
    return condition
