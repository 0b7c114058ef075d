"""Base class and helpers for streams: landing folder input, checkpointing and persisted results."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from claimflow.schemas import INPUT_TABLES
from claimflow.sources.folders import (
    create_text,
    list_names,
    make_folder,
    publish_folder,
    read_text,
    generate_unique_name,
)
from claimflow.sources.parquet import materialize, write_table


class LateRowsError(RuntimeError):
    """Rows arrived behind the watermark and were dropped."""


class Stream(ABC):
    """A streaming job that stores its tables and checkpoint under ``folder``.

    It reads the Parquet files that land anywhere under ``<landing_dir>/<table>`` for each of its
    ``inputs``. When restarted with the same folder, it resumes from the checkpoint.
    """

    inputs: tuple[str, ...] = ("claim_batches",)

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current result from the stored tables."""

    @abstractmethod
    def _sink(self, *streams: DataFrame) -> DataStreamWriter:
        """Define the transformations and sink for the ``inputs`` streams, without setting a trigger."""

    def writer(self, landing_dir: str) -> DataStreamWriter:
        """Build the stream writer. The caller sets the trigger, starts the query and monitors :func:`late_rows`."""
        streams = [
            self._landing_files(f"{landing_dir}/{name}", name) for name in self.inputs
        ]
        return self._sink(*streams).option(
            "checkpointLocation", f"{self.folder}/progress"
        )

    def catch_up(self, landing_dir: str) -> None:
        """Process the files that have landed since the last run, then stop.

        Raises if this or any earlier run dropped late rows, until :meth:`accept_lost_rows` is called.
        """
        query = self.writer(landing_dir).trigger(availableNow=True).start()
        query.awaitTermination()
        if dropped_count := late_rows(query):
            self._note_lost_rows(dropped_count)
        if lost_count := self.lost_rows():
            raise LateRowsError(
                f"the result in {self.folder} lacks rows that landed too late ({lost_count} dropped)"
            )

    def lost_rows(self) -> int:
        """Count the late rows dropped by :meth:`catch_up` that have not been acknowledged yet."""
        log_dir = f"{self.folder}/lost_rows"
        return sum(
            int(read_text(self.spark, f"{log_dir}/{name}"))
            for name in list_names(self.spark, log_dir)
        )

    def accept_lost_rows(self) -> None:
        """Acknowledge the rows dropped so far and accept the result without them. Their log entries are kept."""
        if lost_count := self.lost_rows():
            self._note_lost_rows(-lost_count)

    def _note_lost_rows(self, delta: int) -> None:
        create_text(
            self.spark, f"{self.folder}/lost_rows/{generate_unique_name()}", str(delta)
        )

    def _landing_files(self, folder: str, name: str) -> DataFrame:
        make_folder(self.spark, folder)
        return (
            self.spark.readStream.schema(INPUT_TABLES[name])
            .option("recursiveFileLookup", True)
            .parquet(folder)
        )


def late_rows(query: StreamingQuery) -> int:
    """Count the rows dropped by a watermark in the query's recent micro-batches."""
    return sum(
        state.numRowsDroppedByWatermark
        for batch in query.recentProgress
        for state in batch.stateOperators
    )


def replay(
    stream: Stream, tables: Mapping[str, DataFrame], position: Column, num_runs: int = 2
) -> DataFrame:
    """Replay stored tables through a stream in ascending ``position`` order, and return its result.

    The tables land in ``num_runs`` chunks, and the stream is stopped and restarted between them to simulate
    scheduled runs. Rows with equal positions land together. Each row is identified by its first column,
    the id assigned on arrival, so a later replay delivers exactly the rows that have not landed yet.
    """
    spark = stream.spark
    landing_dir = f"{stream.folder}/landing"
    chunks_by_table = {
        name: _split_by_range(
            _exclude_landed_rows(df, f"{landing_dir}/{name}"), position, num_runs
        )
        for name, df in tables.items()
    }
    for run in range(num_runs):
        for name, chunks in chunks_by_table.items():
            if run < len(chunks):
                staging_dir = f"{stream.folder}/drafts/{uuid4().hex}"
                prior_deliveries = list_names(spark, f"{landing_dir}/{name}")
                write_table(chunks[run], staging_dir)
                publish_folder(
                    spark,
                    staging_dir,
                    f"{landing_dir}/{name}/delivery-{len(prior_deliveries)}",
                )
        stream.catch_up(landing_dir)
    return stream.read()


def _exclude_landed_rows(df: DataFrame, folder: str) -> DataFrame:
    spark, id_column = df.sparkSession, df.columns[0]
    if not list_names(spark, folder):
        return df
    landed = (
        spark.read.schema(df.schema).option("recursiveFileLookup", True).parquet(folder)
    )
    return materialize(df.join(landed.select(id_column), id_column, "left_anti"))


def _split_by_range(
    df: DataFrame, position: Column, num_chunks: int
) -> list[DataFrame]:
    min_pos, max_pos = df.agg(F.min(position), F.max(position)).first()
    if min_pos is None:
        return []
    upper_bounds = [
        min_pos + (max_pos - min_pos) * i // num_chunks
        for i in range(1, num_chunks + 1)
    ]
    return [
        df.filter(position.between(start, end))
        for start, end in zip(
            [min_pos, *[bound + 1 for bound in upper_bounds]], upper_bounds
        )
    ]
