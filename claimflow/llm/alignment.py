"""How the tokens of two tokenizers correspond across a corpus, to carry a model from one vocabulary to another.

Counting is external. Each task lines up its texts once and spills their (pair, document) records to the shared
folder, as radix-partitioned zstd runs. A tree of k-way heap merges counts the documents of each pair. The runs
then stream past their bucket's merged counts, and what each adds goes back to its documents.

No task takes more than ``fan_in`` runs of one bucket, so a pair that is in every document burdens none. The
vocabularies bound a bucket's merged pairs, and the number of blocks grows in proportion to the corpus.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimflow.llm.batches import release_freed_memory, slices, utf8
from claimflow.llm.spilled_runs import (
    MAX_RADIX_BITS,
    SLOT_BITS,
    PairCounts,
    merge,
    spill,
)
from claimflow.llm.token_groups import COUNT_COLUMNS, Aligner, TokenizerPair
from claimflow.sources.parquet import materialize

# A row of the spilled table is either a document, which has a slot, or a block, which has a bucket.
_SPILL_SCHEMA = (
    "run long, slot int, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "bucket int, n_slots int, pairs binary, records binary"
)


@dataclass(frozen=True)
class Alignment:
    """A row for each document, and one for each pair of ids that any document links.

    ``documents`` has the id; the tokens ``n_a`` and ``n_b`` of either side; ``n_groups`` and ``n_links``;
    ``n_best``, the links whose pair is best; ``count_sum``, the sum of the links' counts; and the ``groups``
    themselves, spelled like ``a1,a2|b1;a3|b2,b3``.

    ``pairs`` has ``a_id`` and ``b_id``; their ``count``, the documents that link them; and ``is_best``, true if
    no pair of that A id has a higher count, so also for all that tie.
    """

    documents: DataFrame
    pairs: DataFrame


def align_tokenizers(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_of_groups: Callable[[Column], Column] = lambda groups: groups,
    radix_bits: int = 5,
    fan_in: int = 256,
    run_bytes: int = 4 << 20,
) -> Alignment:
    """Line up both tokenizations of every text, and count the linked pairs of ids over all of them.

    The groups are several times as large as the text; ``keep_of_groups`` can reduce them before they are stored.
    A run holds the records of at most ``run_bytes`` of text, or of one longer text, which is taken whole.

    A text that is null or empty, or whose bytes either side does not spell exactly, has no tokens: its numbers
    are 0 and its groups are ''. Every row is a document of its own, also a repeated one or one with a null id.
    An empty table gives no rows. Other columns are ignored, whatever their names.
    """
    if not 0 <= radix_bits <= MAX_RADIX_BITS or fan_in < 2:
        raise ValueError(
            f"radix_bits must be from 0 to {MAX_RADIX_BITS}, and fan_in at least 2"
        )
    texts = docs.select(col(id_col).alias("id"), utf8(text_col).alias("text"))
    spilled = _spill_runs(texts, tokenizers, radix_bits, run_bytes)
    spilled = materialize(spilled.withColumn("groups", keep_of_groups(col("groups"))))

    # Runs are dealt by a hash, so the merges aim at half the fan-in, which none then exceeds in practice.
    merges = max(math.ceil(2 * spilled.where(col("bucket") == 0).count() / fan_in), 1)
    blocks = spilled.where(isnotnull("bucket")).withColumn(
        "merge", pmod(xxhash64("run"), lit(merges))
    )
    counts = materialize(_merge_runs(blocks, merges, fan_in))
    documents = spilled.where(isnotnull("slot")).join(
        _compute_slot_counts(blocks, counts, merges), ["run", "slot"]
    )
    return Alignment(
        documents.select(
            col("id").alias(id_col), *COUNT_COLUMNS, "n_best", "count_sum", "groups"
        ),
        counts.mapInArrow(
            _decode_pair_batches, "a_id long, b_id long, count long, is_best boolean"
        ),
    )


def _spill_runs(
    texts: DataFrame, tokenizers: TokenizerPair, radix_bits: int, run_bytes: int
) -> DataFrame:
    """The documents and blocks of all runs. A task writes both together, so a retry keeps their slots in step."""
    shared = texts.sparkSession.sparkContext.broadcast(
        (tokenizers.byte_level.definition, tokenizers.piece_model)
    )
    schema = StructType.fromDDL(_SPILL_SCHEMA).add("id", texts.schema["id"].dataType)
    layout = to_arrow_schema(schema)

    def rows(size: int, run: int, **columns) -> pa.RecordBatch:
        columns["run"] = np.full(size, run)
        return pa.record_batch(
            [columns.get(it.name, pa.nulls(size, it.type)) for it in layout],
            schema=layout,
        )

    def line_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)
        most = 1 << SLOT_BITS
        pieces = (
            batch[first : first + most]
            for batch in batches
            for first in range(0, len(batch), most)
        )
        parts = (part for piece in pieces for part in slices(piece, run_bytes))
        for run, part in enumerate(parts, TaskContext.get().partitionId() << 32):
            columns, links = aligner.align(part["text"])
            yield rows(len(part), run, id=part["id"], slot=range(len(part)), **columns)
            pairs, records = zip(*spill(links, radix_bits))
            size = len(pairs)
            yield rows(
                size,
                run,
                bucket=range(size),
                n_slots=[len(part)] * size,
                pairs=pairs,
                records=records,
            )
            del columns, links
        del aligner
        release_freed_memory()

    return texts.mapInArrow(line_up, schema)


def _merge_runs(blocks: DataFrame, merges: int, fan_in: int) -> DataFrame:
    """One frame of counted ``pairs`` for each ``bucket``, after as many levels of merging as it takes."""

    def merge_frames(frames: pa.Table) -> pa.Table:
        return (
            frames[:1]
            .drop_columns("pairs")
            .append_column("pairs", [[merge(frames["pairs"].to_pylist())]])
        )

    frames = blocks.select("bucket", "merge", "pairs")
    while True:
        frames = frames.groupBy("bucket", "merge").applyInArrow(
            merge_frames, "bucket int, merge long, pairs binary"
        )
        if merges == 1:
            return frames.drop("merge")
        merges = math.ceil(merges / fan_in)
        frames = frames.withColumn("merge", col("merge") % merges)


def _compute_slot_counts(
    blocks: DataFrame, counts: DataFrame, merges: int
) -> DataFrame:
    """``n_best`` and ``count_sum`` for each ``run`` and ``slot``."""

    def stream_back(runs: pa.Table, merged: pa.Table) -> pa.Table:
        totals = PairCounts(merged["pairs"][0].as_py())
        sums = map(
            totals.contributions,
            *(runs[name].to_pylist() for name in ("pairs", "records", "n_slots")),
        )
        return pa.table(
            {
                "run": runs["run"],
                "sums": pa.array(map(list, sums), pa.list_(pa.list_(pa.int64()))),
            }
        )

    cell = ["bucket", "merge"]
    copies = counts.withColumn(
        "merge", explode(sequence(lit(0).cast("long"), lit(merges - 1)))
    )
    cells = (
        blocks.select(*cell, "run", "n_slots", "pairs", "records")
        .groupBy(cell)
        .cogroup(copies.groupBy(cell))
    )
    returned = cells.applyInArrow(
        stream_back, "run long, sums array<array<long>>"
    ).repartition("run")
    by_slot = arrays_zip(
        col("sums")[0].alias("n_best"), col("sums")[1].alias("count_sum")
    )
    added = returned.select("run", posexplode(by_slot).alias("slot", "added")).groupBy(
        "run", "slot"
    )
    return added.agg(
        *[F.sum(f"added.{name}").alias(name) for name in ("n_best", "count_sum")]
    )


def _decode_pair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for counts in (
        PairCounts(frame.as_py()) for batch in batches for frame in batch["pairs"]
    ):
        yield pa.record_batch(
            {
                "a_id": counts.a_ids,
                "b_id": counts.b_ids,
                "count": counts.documents,
                "is_best": counts.is_best,
            }
        )
