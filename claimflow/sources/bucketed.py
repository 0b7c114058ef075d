"""Parquet folders bucketed by one column, so joins on that column avoid shuffling them.

Spark tracks bucketing metadata only in its catalog. Each read and write therefore registers the folder as a
uniquely named external table and drops it afterwards, which leaves the data files intact.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimflow.sources.folders import qualify_path
from claimflow.sources.parquet import create_empty_df


def write_bucketed(df: DataFrame, folder: str, column: str, n_buckets: int) -> None:
    """Write a new folder with one file per bucket."""
    spark = df.sparkSession
    writer = (
        df.repartition(n_buckets, column)
        .write.format("parquet")
        .bucketBy(n_buckets, column)
        .sortBy(column)
    )
    with _temporary_table_name(spark) as table_name:
        writer.option("path", qualify_path(spark, folder)).saveAsTable(table_name)


def read_bucketed(
    spark: SparkSession,
    folder: str,
    subfolders: Sequence[str],
    schema: StructType,
    column: str,
    n_buckets: int,
) -> DataFrame:
    """Read subfolders with the same bucket spec as one table. Return an empty DataFrame if there are none."""
    if not subfolders:
        return create_empty_df(spark, schema)
    path_glob = f"{qualify_path(spark, folder)}/{{{','.join(subfolders)}}}".replace(
        "\\", "\\\\"
    ).replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({column}) INTO {n_buckets} BUCKETS LOCATION '{path_glob}'"
        )
        return spark.table(table_name).select(schema.names)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"claimflow_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
