"""Append-only storage for immutable, numbered batches."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, isnull, lit, xxhash64
from pyspark.sql.types import StructType

from claimflow.sources.csv_files import read_csv, write_csv
from claimflow.sources.folders import (
    create_text,
    draft_in,
    list_names,
    make_folder,
    read_text,
    publish_staged_folder,
)
from claimflow.sources.parquet import read_parquet, replace_batches

FILE_FORMATS = ("parquet", "csv")
EMPTY_CHECKSUM = "0:0"


class ChangedBatchError(ValueError):
    """A batch number was reused with different content. ``checksums`` holds the incoming checksums, if known."""

    def __init__(self, message: str, checksums: Mapping[int, str] | None = None):
        super().__init__(message)
        self.checksums = dict(checksums or {})


def row_hash(columns: Sequence[str]) -> Column:
    """Hash ``columns``. Unlike Spark's built-in hash, the result also depends on which columns are null."""
    return xxhash64(*columns, *[isnull(name) for name in columns])


def checksum_agg(columns: Sequence[str]) -> Column:
    """Build an aggregate checksum expression formatted as ``<row count>:<sum of row hashes>``."""
    hash_sum = coalesce(F.sum(row_hash(columns).cast("decimal(20,0)")), lit(0))
    return concat_ws(":", count("*"), hash_sum).alias("checksum")


def row_count(checksum: str) -> int:
    return int(checksum.partition(":")[0])


def compute_batch_checksums(df: DataFrame, columns: Sequence[str]) -> dict[int, str]:
    """Compute an order-independent checksum for each ``batch_no``."""
    return dict(df.groupBy("batch_no").agg(checksum_agg(columns)).collect())


def have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Compare two DataFrames by row count and order-independent checksum, without shuffling their rows."""

    def signed_hashes(df: DataFrame, sign: int) -> DataFrame:
        digest = row_hash(left.columns).cast("decimal(20,0)")
        return df.select(lit(sign).alias("rows"), (digest * sign).alias("checksum"))

    difference = (
        signed_hashes(left, 1)
        .union(signed_hashes(right, -1))
        .agg(F.sum("rows"), F.sum("checksum"))
        .first()
    )
    return not any(difference)


def get_pending_batches(
    incoming: Mapping[int, str], committed: Mapping[int, str], place: str
) -> dict[int, str]:
    """Return incoming batches that are not yet committed. Raise if a committed batch's checksum differs."""
    changed = {
        number: checksum
        for number, checksum in incoming.items()
        if committed.get(number, checksum) != checksum
    }
    if changed:
        numbers = ", ".join(map(str, sorted(changed)))
        raise ChangedBatchError(
            f"{place} holds other rows as batch {numbers}; use a new number", changed
        )
    return {
        batch_no: checksum
        for batch_no, checksum in incoming.items()
        if batch_no not in committed
    }


class BatchFolder:
    """An append-only Parquet or CSV table partitioned by ``batch_no``.

    A batch is committed once its checksum is recorded in ``_batches``, so a partially written batch is rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        file_format: str = "parquet",
    ):
        if file_format not in FILE_FORMATS:
            raise ValueError(f"the format must be one of {', '.join(FILE_FORMATS)}")
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._format = file_format
        self._content = [
            name
            for name in schema.names
            if name not in ("batch_no", "system_timestamp")
        ]

    def finished(self) -> dict[int, str]:
        """Return the checksum of each committed batch."""
        markers = [
            name.split(".")
            for name in list_names(self._spark, f"{self._folder}/_batches")
        ]
        if any(file_format != self._format for _, file_format in markers):
            raise ValueError(f"{self._folder} is not a {self._format} table")
        return {
            int(number): read_text(self._spark, self._note(int(number)))
            for number, _ in markers
        }

    def checksums(self, df: DataFrame) -> dict[int, str]:
        """Compute the checksum of each batch in ``df``, excluding the run timestamp."""
        return compute_batch_checksums(df, self._content)

    def add_one(
        self,
        df: DataFrame,
        batch_no: int | None,
        get_min_batch_no: Callable[[], int] = lambda: 1,
    ) -> int:
        """Append ``df`` as one batch in a single pass and return its batch number.

        The checksum is observed while writing to a staging folder, which is then renamed, or discarded if the batch
        already exists. If ``batch_no`` is None, previously committed content keeps its number; new content gets the
        lowest number that is at least ``get_min_batch_no()`` and above all committed batch numbers.
        """
        observation = Observation()
        df = df.select([name for name in self._schema.names if name != "batch_no"])
        with draft_in(self._spark, self._folder) as staging_dir:
            self._write(
                df.observe(observation, checksum_agg(self._content)), staging_dir
            )
            checksum = observation.get["checksum"]
            committed = self.finished()
            if batch_no is None:
                matches = [
                    number
                    for number, stored_checksum in committed.items()
                    if stored_checksum == checksum
                ]
                batch_no = (
                    min(matches)
                    if matches
                    else max(get_min_batch_no(), max(committed, default=0) + 1)
                )
            if get_pending_batches({batch_no: checksum}, committed, self._folder):
                publish_staged_folder(
                    self._spark, staging_dir, f"{self._folder}/batch_no={batch_no}"
                )
                create_text(self._spark, self._note(batch_no), checksum)
        return batch_no

    def add(self, df: DataFrame, checksums: Mapping[int, str] | None = None) -> None:
        """Write uncommitted batches. Raise before writing anything if a committed batch has different content."""
        pending = get_pending_batches(
            self.checksums(df) if checksums is None else checksums,
            self.finished(),
            self._folder,
        )
        df = df.select(self._schema.names).filter(col("batch_no").isin(list(pending)))
        if self._format == "csv":
            for batch_no in pending:
                write_csv(
                    df.filter(col("batch_no") == batch_no).drop("batch_no"),
                    f"{self._folder}/batch_no={batch_no}",
                )
        elif pending:
            replace_batches(df, self._folder, list(pending))
        for batch_no, checksum in pending.items():
            create_text(self._spark, self._note(batch_no), checksum)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        make_folder(self._spark, self._folder)
        df = (read_csv if self._format == "csv" else read_parquet)(
            self._spark, self._folder, self._schema
        )
        return df.filter(col("batch_no").isin(list(self.finished()))).select(
            self._schema.names
        )

    def _write(self, df: DataFrame, folder: str) -> None:
        if self._format == "csv":
            write_csv(df, folder)
        else:
            df.write.parquet(folder)

    def _note(self, batch_no: int) -> str:
        return f"{self._folder}/_batches/{batch_no}.{self._format}"
