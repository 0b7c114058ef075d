"""Parquet readers and writers. Each writer reads its output back and returns it, which also truncates lineage."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from claimflow.sources.folders import (
    delete_scratch_folder,
    list_names,
    replacing,
    replacing_parts,
    scratch_block,
    create_scratch_folder,
)


def read_parquet(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, which may be empty, with columns in ``schema`` order."""
    return spark.read.schema(schema).parquet(folder).select(schema.names)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(1)
        .select([lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


def read_partitions(
    spark: SparkSession, folder: str, partitions: list[str], schema: StructType
) -> DataFrame:
    """Read the given ``column=value`` partitions of a table. Return an empty DataFrame if none are given."""
    if not partitions:
        return create_empty_df(spark, schema)
    reader = spark.read.schema(schema).option("basePath", folder)
    return reader.parquet(
        *[f"{folder}/{partition}" for partition in partitions]
    ).select(schema.names)


def write_table(rows: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Write ``rows`` to a staging folder and replace the table on success."""
    with replacing(rows.sparkSession, folder) as staging_dir:
        rows.write.partitionBy(*partition_by).parquet(staging_dir)
    return read_parquet(rows.sparkSession, folder, rows.schema)


def replace_batches(
    rows: DataFrame, folder: str, batch_numbers: list[int]
) -> DataFrame:
    """Overwrite the given ``batch_no`` partitions with ``rows`` and read them back.

    A listed batch with no rows is emptied. Other partitions are untouched, and a failed write changes nothing.
    """
    spark = rows.sparkSession
    with replacing_parts(spark, folder) as staging_dir:
        rows.write.partitionBy("batch_no").parquet(staging_dir)
        empty_partitions = {f"batch_no={batch_no}" for batch_no in batch_numbers} - set(
            list_names(spark, staging_dir)
        )
        for partition in empty_partitions.intersection(list_names(spark, folder)):
            rows.drop("batch_no").limit(0).write.parquet(f"{staging_dir}/{partition}")
    return read_parquet(spark, folder, rows.schema).filter(
        col("batch_no").isin(batch_numbers)
    )


def write_version(rows: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Write the next numbered version of a table and keep all earlier ones."""
    spark = rows.sparkSession
    versions = [
        int(name[1:]) for name in list_names(spark, folder) if name[1:].isdigit()
    ]
    version_dir = f"{folder}/v{max(versions, default=0) + 1:05d}"
    rows.write.mode("errorifexists").partitionBy(*partition_by).parquet(version_dir)
    return read_parquet(spark, version_dir, rows.schema)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and write the result to shared storage, where it survives executor loss.

    Unlike ``checkpoint()``, a Parquet table gives the optimizer accurate size statistics, so Spark
    broadcasts it exactly when it is small. It also allows column pruning in downstream steps.
    """
    return _write_and_read_back(create_scratch_folder(rows.sparkSession), rows)


def run_materialized_stages(
    rows: DataFrame, stages: Sequence[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the stages in order, materializing each result as the input to the next.

    Once a result is written, the stage's scratch tables and the previous result are deleted.
    """
    spark, previous_folder = rows.sparkSession, None
    for stage in stages:
        folder = create_scratch_folder(spark)
        with scratch_block(spark):
            rows = _write_and_read_back(folder, stage(rows))
        if previous_folder is not None:
            delete_scratch_folder(spark, previous_folder)
        previous_folder = folder
    return rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Partitions on a lost executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_read_back(folder: str, rows: DataFrame) -> DataFrame:
    rows.write.mode("append").parquet(folder)
    return read_parquet(rows.sparkSession, folder, rows.schema)
