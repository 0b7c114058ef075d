"""Streams that deduplicate incoming claims and apply corrections.

A duplicate or correction can arrive arbitrarily late, so state can never be evicted. These streams
therefore use their output table as state instead of duplicating it in a state store. They also
pre-aggregate each micro-batch before the shuffle, so heavily duplicated claims do not cause skew.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from claimflow.functions.times import utc_month
from claimflow.operators.joins import all_not_null
from claimflow.operators.narrowing import prefilter_by_key_hash
from claimflow.schemas import ARRIVAL_ORDER, CLAIM_KEY, CLAIMS, DATE, INT, LONG, table
from claimflow.sources.batches import row_hash
from claimflow.sources.folders import scratch_block
from claimflow.sources.parquet import materialize
from claimflow.streaming.storage import CompactingTable, UpsertTable
from claimflow.streaming.stream import Stream

_LATEST_SCHEMA = table(CLAIMS, batch_no=INT, arrival_id=LONG, arrivals=LONG)


class DistinctClaimStream(Stream):
    """Deduplicates claim rows, appending the first occurrence of each to ``folder/claims``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._claims = CompactingTable(
            spark,
            f"{folder}/claims",
            table(CLAIMS, creation_month=DATE),
            ["creation_month"],
        )

    def read(self) -> DataFrame:
        return self._claims.read().select(CLAIMS.names)

    def _sink(self, arrivals: DataFrame) -> DataStreamWriter:
        return arrivals.select(CLAIMS.names).writeStream.foreachBatch(
            self._append_unseen
        )

    def _append_unseen(self, claims: DataFrame, epoch: int) -> None:
        month = col("creation_month")
        key_hash = row_hash(CLAIMS.names)
        with scratch_block(self.spark):
            claims = materialize(
                claims.distinct().withColumns(
                    {"creation_month": utc_month("creation_date"), "key_hash": key_hash}
                )
            )
            # Duplicates have the same month, so Parquet statistics let the scan skip most of the stored data.
            months, has_null_month = claims.agg(
                collect_set(month), count_if(month.isNull()) > 0
            ).first()
            existing = self._claims.read(before=epoch).filter(
                month.isin(months) | (month.isNull() & lit(has_null_month))
            )
            existing = prefilter_by_key_hash(existing, key_hash, claims)
            join_condition = [
                claims[name].eqNullSafe(existing[name]) for name in CLAIMS.names
            ]
            self._claims.append(
                epoch, claims.join(existing, join_condition, "left_anti")
            )


class LatestClaimStream(Stream):
    """Upserts each claim's latest version and arrival count into ``folder/claims``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._claims = UpsertTable(
            spark, f"{folder}/claims", _LATEST_SCHEMA, _merge_latest_versions
        )

    def read(self) -> DataFrame:
        return self._claims.read()

    def _sink(self, arrivals: DataFrame) -> DataStreamWriter:
        versions = arrivals.filter(all_not_null(CLAIM_KEY)).withColumn(
            "arrivals", lit(1)
        )
        return versions.writeStream.foreachBatch(
            lambda batch_df, epoch: self._claims.upsert(epoch, batch_df)
        )


def _merge_latest_versions(versions: DataFrame) -> DataFrame:
    value_columns = [name for name in CLAIMS.names if name not in CLAIM_KEY]
    return (
        versions.groupBy(CLAIM_KEY)
        .agg(
            F.max(struct(*ARRIVAL_ORDER, *value_columns)).alias("latest"),
            F.sum("arrivals").alias("arrivals"),
        )
        .select(*CLAIM_KEY, "latest.*", "arrivals")
        .select(_LATEST_SCHEMA.names)
    )
