"""Helpers for processing Arrow batches in Python with bounded memory."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from claimflow.operators.joins import unique_column_name

SLICE_BYTES = 2 << 20
_NUMBERS_PER_ROW = 4096

# Takes one Arrow array per input column, and returns one sequence per result field.
Kernel = Callable[..., Sequence]
Model = TypeVar("Model")


def utf8(text: str | Column) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return (
        coalesce(col(text) if isinstance(text, str) else text, lit(""))
        .cast("string")
        .cast("binary")
    )


def slices(batch: pa.RecordBatch | pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator:
    """Yield slices of a batch in order, halving recursively until each fits in ``max_bytes`` or is a single row."""
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from slices(batch[: len(batch) // 2], max_bytes)
        yield from slices(batch[len(batch) // 2 :], max_bytes)
    elif len(batch):
        yield batch


def with_fields(
    df: DataFrame,
    inputs: Sequence[Column],
    ddl: str,
    make_kernel: Callable[[], Kernel],
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns declared in ``ddl`` by applying a kernel to ``inputs``. Other columns stay in the JVM.

    ``make_kernel`` is called once per task, so it can load a model.
    """
    schema = StructType.fromDDL(ddl)
    arrow_fields = list(to_arrow_type(schema))

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for batch in batches:
            for chunk in slices(batch, max_bytes):
                results = zip(kernel(*chunk.flatten()), arrow_fields, strict=True)
                columns = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)
        del kernel
        release_freed_memory()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a downstream filter on its result.
    kernel_udf = arrow_udf(apply_kernel, schema).asNondeterministic()
    struct_col = unique_column_name("_fields", df)
    result_df = df.withColumn(
        struct_col,
        kernel_udf(struct(*[c.alias(f"c{i}") for i, c in enumerate(inputs)])),
    )
    return result_df.withColumns(
        {name: col(struct_col)[name] for name in schema.names}
    ).drop(struct_col)


def broadcast_model(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a bounded-size model and return its loader. Unlike a plain broadcast, this ships its classes too."""
    model_bc = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: cloudpickle.loads(model_bc.value)


def release_freed_memory() -> None:
    """Release freed memory to the OS. Spark reuses workers, which would otherwise stay at peak memory usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def make_row_kernel(row_fn: Callable[..., tuple]) -> Callable[[], Kernel]:
    """Wrap a row-wise function as a kernel factory for :func:`with_fields`."""
    return lambda: lambda *columns: zip(
        *map(row_fn, *[column.to_pylist() for column in columns])
    )


def sum_over_partitions(
    df: DataFrame, map_fn: Callable[[Iterator], Iterable[np.ndarray]], size: int
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``map_fn`` yields from each partition's batch slices.

    Partial sums are merged on the executors chunk by chunk, so the driver collects a single vector
    regardless of the number of partitions.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for vector in map_fn(
            batch_slice for batch in batches for batch_slice in slices(batch)
        ):
            total += vector
        for start in range(0, size, _NUMBERS_PER_ROW):
            if (chunk := total[start : start + _NUMBERS_PER_ROW]).any():
                yield pa.record_batch({"first": [start], "piece": [chunk.tobytes()]})

    def merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
        # Sum in a fixed order to keep floating-point rounding deterministic.
        total = sum(
            np.frombuffer(chunk) for chunk in sorted(partial_sums["piece"].to_pylist())
        )
        return pa.table(
            {"first": partial_sums["first"][:1], "piece": [total.tobytes()]}
        )

    schema = "first long, piece binary"
    sums_df = (
        df.mapInArrow(sum_partition, schema)
        .groupBy("first")
        .applyInArrow(merge_partial_sums, schema)
    )
    total = np.zeros(size)
    for start, chunk in sums_df.collect():
        total[start : start + _NUMBERS_PER_ROW] = np.frombuffer(chunk)
    return total


def ragged_range(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the half-open ranges ``[starts[i], starts[i] + lengths[i])``."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal, non-negative values, followed by the last run's end offset."""
    return np.flatnonzero(np.diff(values, prepend=-1, append=-2))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each integer to 64 bits with SplitMix64."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    return mixed ^ mixed >> 31


def as_byte_view(values: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of a binary array."""
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int32)[values.offset :]
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[len(values)]]
