"""Batch checksums (seals) for detecting changes to a stored batch without keeping a copy of its rows.

A seal is a hash of the sum of the rows' SHA-256 digests. The sum is independent of row order, files and layers,
includes duplicates and is partially aggregated before the shuffle, so any batch takes one scan and one small record.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    substring,
    to_json,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.types import StructField

from claimflow.functions.times import run_timestamp
from claimflow.operators.loading import list_batch_numbers
from claimflow.schemas import DATE, INT, LEDGER, LONG, TEXT, TIME, table
from claimflow.sources.folders import draft_in, list_names, publish_folder
from claimflow.sources.parquet import materialize, read_partitions

SEALS_SCHEMA = table(batch_no=INT, row_count=LONG, seal=TEXT, sealed_at=TIME)
_DIGITS_PER_SUM = 16


class SealTable:
    """Append-only table of batch seals, stored under ``folder`` separately from the ledger."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def read(self) -> DataFrame:
        return read_partitions(
            self._spark,
            self._folder,
            list_names(self._spark, self._folder),
            SEALS_SCHEMA,
        )

    def seal_new_batches(self, transactions: DataFrame) -> None:
        """Write seals for unsealed batches. If two runs are concurrent, one fails and adds nothing."""
        partition_path = (
            f"{self._folder}/sealing={len(list_names(self._spark, self._folder))}"
        )
        # Unlike a join, this predicate is pushed down to the scan, skipping the row groups of sealed batches.
        is_new = isnotnull("batch_no") & ~col("batch_no").isin(
            list_batch_numbers(self.read())
        )
        new_seals = materialize(compute_batch_seals(transactions.filter(is_new)))
        if not new_seals.isEmpty():
            with draft_in(self._spark, self._folder) as staging_path:
                new_seals.withColumn("sealed_at", run_timestamp()).write.parquet(
                    staging_path
                )
                publish_folder(self._spark, staging_path, partition_path)

    def verify(self, transactions: DataFrame) -> DataFrame:
        """Compare batches with their seals, returning each batch's sealed and current row counts and ``status``.

        The status is ``unsealed`` if there is no seal, ``missing`` if no rows are found, ``changed`` if any row was
        added, removed or modified, and otherwise ``intact``. Rows with a null ``batch_no`` are never sealed.
        """
        expected = self.read().alias("sealed")
        actual = compute_batch_seals(transactions).alias("found")
        status = (
            when(isnull("sealed.seal"), "unsealed")
            .when(isnull("found.seal"), "missing")
            .when(col("sealed.seal") != col("found.seal"), "changed")
            .otherwise("intact")
        )
        return expected.join(actual, "batch_no", "full").select(
            "batch_no",
            coalesce("sealed.row_count", lit(0)).alias("sealed_rows"),
            coalesce("found.row_count", lit(0)).alias("found_rows"),
            status.alias("status"),
        )


def compute_batch_seals(transactions: DataFrame) -> DataFrame:
    """Compute the ``row_count`` and ``seal`` of each batch over the eleven ledger columns."""
    row_json = to_json(
        struct(*map(_canonicalize_field, LEDGER)), {"ignoreNullFields": "false"}
    )
    digests = transactions.select("batch_no", sha2(row_json, 256).alias("digest"))
    chunk_sums = [
        F.sum(
            conv(substring("digest", offset + 1, _DIGITS_PER_SUM), 16, 10).cast(
                "decimal(28,0)"
            )
        )
        for offset in range(0, 64, _DIGITS_PER_SUM)
    ]
    seal = sha2(concat_ws(":", count("*"), *chunk_sums), 256)
    return digests.groupBy("batch_no").agg(
        count("*").alias("row_count"), seal.alias("seal")
    )


def _canonicalize_field(field: StructField) -> Column:
    """Convert a column to a lossless canonical form that is independent of session configuration."""
    encoders = {TIME: unix_micros, DATE: unix_date, TEXT: F.hex}
    return encoders.get(field.dataType, col)(field.name).alias(field.name)
