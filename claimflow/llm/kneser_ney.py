"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), for perplexity filtering.

Counting takes one shuffle per order, from highest to lowest. Each shard aggregates and writes its n-grams,
then emits two records per n-gram for the next lower order: a continuation count for its suffix and context
statistics for its prefix. All counters are additive and n-grams are partitioned by their own hash, so frequent
words or phrases cause no skew. Rows are pre-aggregated and shuffled in compressed blocks. Nothing is pruned.

The number of shards is capped, so the blocks grow linearly with the corpus and each worker memory-maps few files.
A shard that is too large to sort at once is split by hash within its task, but still written as one file.

Texts are tokenized into words, with A-Z lower-cased, followed by an end token.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.batches import (
    lengths_to_offsets,
    ragged_range,
    slices,
    sum_over_partitions,
    utf8,
    with_fields,
)
from claimflow.llm.count_blocks import (
    BLOCK_SCHEMA,
    Columns,
    downcast_unsigned,
    pack_blocks,
    argsort_by_keys,
    sum_runs,
    unpack_blocks,
)
from claimflow.llm.ngram_tables import (
    MAX_SHARDS,
    START_ID,
    NgramTable,
    WordTable,
    compute_addresses,
    get_subshard_ids,
    get_shard_ids,
    word_hashes,
)
from claimflow.llm.words import Words
from claimflow.sources.folders import qualify_uri, create_scratch_folder
from claimflow.sources.sizes import get_shuffle_partitions

# Discounts for counts of 1, 2 and 3+, used when an order has too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_END_TOKEN = b""
_LOW_32_MASK = 0xFFFFFFFF
_COUNT_BATCH_BYTES = 10 << 20
_SCORE_BATCH_BYTES = 6 << 20
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class LanguageModel:
    """Table location and summary statistics of a trained model."""

    folder: str
    word_shards: int
    gram_shards: int
    train_tokens: int
    vocabulary_size: int
    # Per order, starting at 1: the number of n-grams with a count of 1, 2, 3, 4 and 5+, then the total count.
    tallies: tuple[tuple[int, ...], ...]

    @property
    def order(self) -> int:
        return len(self.tallies)

    def discounts(self, order: int) -> tuple[float, ...]:
        """Return the discounts for counts of 1, 2 and 3+."""
        n = self.tallies[order - 1][:4]
        if all(n):
            y = n[0] / (n[0] + 2 * n[1])
            estimates = tuple(k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3))
            if min(estimates) > 0:
                return estimates
        return FALLBACK_DISCOUNTS


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    order: int = 3,
    folder: str | None = None,
    shard_tokens: int = 1_000_000,
    max_shards: int = 512,
) -> LanguageModel:
    """Train a model and write its count tables to ``folder`` (default: an application-scoped scratch folder).

    Each order has at most ``max_shards`` files, and a task sorts the n-grams of ``shard_tokens`` tokens at a time.

    Duplicate texts are counted each time, and a null or empty text contributes one end token. Empty input
    yields an empty vocabulary and a model that assigns probability 1 to every text. The result does not
    depend on input partitioning, and task retries are idempotent.
    """
    spark = docs.sparkSession
    folder = qualify_uri(spark, folder or create_scratch_folder(spark))
    texts = docs.select(utf8(text_col).alias("text"))
    word_shards = get_shuffle_partitions(docs)
    with _eager_shuffle_cleanup(spark):
        train_tokens, vocabulary_size = _count_words(texts, folder, word_shards)
        n_subshards = max(
            math.ceil(train_tokens / shard_tokens),
            spark.sparkContext.defaultParallelism,
        )
        gram_shards = min(n_subshards, max_shards, MAX_SHARDS)
        count_stats = _count_ngrams(
            texts,
            folder,
            order,
            word_shards,
            gram_shards,
            math.ceil(n_subshards / gram_shards),
        )
    return LanguageModel(
        folder, word_shards, gram_shards, train_tokens, vocabulary_size, count_stats
    )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    smoothing: float = 0.1,
) -> DataFrame:
    """Add each text's log10 probability ``score`` and its per-token ``perplexity``.

    ``n_tokens`` includes the end token, which is the only token of a null or empty text. ``n_known`` counts
    tokens seen in training. All out-of-vocabulary words share one vocabulary entry. ``base_score`` is the
    log10 probability under a unigram baseline with additive ``smoothing``.

    Every row is scored, including duplicates and rows with a null id. Empty input returns no rows.
    Texts are never truncated. Other columns are preserved unless an output column has the same name.
    """

    def make_kernel():
        word_table = WordTable(model.folder, model.word_shards)
        tables = [
            NgramTable(model.folder, order, model.gram_shards)
            for order in range(1, model.order + 1)
        ]

        def kernel(texts: pa.Array) -> list[np.ndarray]:
            ids, positions, counts, n_tokens = _encode_with_padding(
                texts, word_table, model.order
            )
            base_log_probs = np.log10(
                (counts + smoothing)
                / (model.train_tokens + smoothing * (model.vocabulary_size + 1))
            )
            log_probs = np.log10(
                _interpolate_probabilities(model, tables, ids)[positions]
            )
            starts = lengths_to_offsets(n_tokens)[:-1]
            n_known, base_score, score = (
                np.add.reduceat(v, starts)
                for v in (np.sign(counts), base_log_probs, log_probs)
            )
            return [n_tokens, n_known, base_score, score, 10 ** (-score / n_tokens)]

        return kernel

    fields = "n_tokens long, n_known long, base_score double, score double, perplexity double"
    return with_fields(docs, [utf8(text_col)], fields, make_kernel, _SCORE_BATCH_BYTES)


def _interpolate_probabilities(
    model: LanguageModel, tables: Sequence[NgramTable], ids: np.ndarray
) -> np.ndarray:
    """Compute each token's conditional probability, interpolating from the uniform distribution up through each order."""
    probabilities = np.full(len(ids), 1 / (model.vocabulary_size + 1))
    n1, n2, *n3_plus, total = model.tallies[0]
    context_stats = np.array([[0, total, n1, n2, sum(n3_plus)]], np.float64)
    context_idx = 0
    for table in tables:
        if table.order == 1:
            encoded = pa.array(ids).dictionary_encode()
            ngram_stats, ngram_idx = table.look_up([encoded.dictionary.to_numpy()])
            ngram_idx = ngram_idx[encoded.indices.to_numpy()]
        else:
            ngram_stats, ngram_idx = table.look_up(
                [np.roll(ids, lag) for lag in reversed(range(table.order))]
            )
        discounts = np.array([0, *model.discounts(table.order)])
        discounted = (
            ngram_stats[:, 0] - discounts[np.minimum(ngram_stats[:, 0], 3).astype(int)]
        )
        # An unseen context has no n-grams, so the lower-order probability is left unchanged.
        totals = np.maximum(context_stats[:, 1], 1)
        backoff_mass = np.where(
            context_stats[:, 1] > 0, context_stats[:, 2:] @ discounts[1:], 1
        )
        probabilities = (
            discounted.take(ngram_idx) + backoff_mass.take(context_idx) * probabilities
        ) / totals.take(context_idx)
        context_stats = ngram_stats
        context_idx = np.roll(ngram_idx, 1)
    return probabilities


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, each token's index into them, and the token count per text."""
    words = Words.lower_cased(texts)
    token_idx = np.insert(
        words.positions, np.cumsum(words.per_text), len(words.spellings)
    )
    return word_hashes([*words.distinct, _END_TOKEN]), token_idx, words.per_text + 1


def _encode_with_padding(
    texts: pa.Array, word_table: WordTable, order: int
) -> tuple[np.ndarray, ...]:
    """Return token ids (each text left-padded with start tokens), token positions, training counts and tokens per text."""
    hashes, token_idx, n_tokens = _tokens(texts)
    vocab_ids, vocab_counts = word_table.look_up(hashes)
    offsets = lengths_to_offsets(n_tokens + order - 1)
    positions = ragged_range(offsets[:-1] + order - 1, n_tokens)
    vocab_ids = downcast_unsigned(vocab_ids)
    ids = np.full(offsets[-1], START_ID, vocab_ids.dtype)
    ids[positions] = vocab_ids[token_idx]
    return ids, positions, vocab_counts[token_idx], n_tokens


def _count_words(texts: DataFrame, folder: str, n_shards: int) -> tuple[int, int]:
    """Write the vocabulary and return the total and distinct token counts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk
            for batch in batches
            for chunk in slices(batch["text"], _COUNT_BATCH_BYTES)
        ):
            hashes, token_idx, _ = _tokens(chunk)
            shard_ids = (hashes % np.uint64(n_shards)).astype(np.int64)
            yield pack_blocks(
                {"hash": hashes, "count": np.bincount(token_idx)}, shard_ids
            )

    def write_shard(key: tuple, group: pa.Table) -> pa.Table:
        counters = unpack_blocks(group, ["hash", "count"])
        hashes = counters.pop("hash").astype(np.uint64)
        hashes, _, totals = sum_runs(hashes, counters, np.argsort(hashes))
        WordTable.write_shard(folder, key[0].as_py(), n_shards, hashes, totals["count"])
        return pa.table({"tokens": [totals["count"].sum()], "words": [len(hashes)]})

    shard_stats = _group_by_all_shards(
        texts.mapInArrow(count_partition, BLOCK_SCHEMA), n_shards
    ).applyInArrow(write_shard, "tokens long, words long")
    return tuple(shard_stats.agg(F.sum("tokens"), F.sum("words")).collect()[0])


def _count_ngrams(
    texts: DataFrame,
    folder: str,
    order: int,
    word_shards: int,
    gram_shards: int,
    subshards_per_shard: int,
) -> tuple[tuple[int, ...], ...]:
    """Write the n-gram tables for all orders in one job and return the count statistics per order."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_table = WordTable(folder, word_shards)
        for chunk in (
            chunk
            for batch in batches
            for chunk in slices(batch["text"], _COUNT_BATCH_BYTES)
        ):
            ids, positions, _, _ = _encode_with_padding(chunk, word_table, order)
            ngrams = [ids[positions - lag] for lag in reversed(range(order))]
            yield _build_ngram_blocks(
                ngrams, {"count": np.ones(len(positions), bool)}, gram_shards
            )

    def make_shard_writer(table: NgramTable):
        def write_shard(key: tuple, group: pa.Table) -> pa.Table:
            lower_order_blocks: list[pa.RecordBatch] = []
            subshards = _split_by_hash_range(group, table, subshards_per_shard)
            table.write_shard(
                key[0].as_py(),
                (
                    _aggregate_blocks(subshard, table, lower_order_blocks)
                    for subshard in subshards
                ),
            )
            return pa.Table.from_batches(lower_order_blocks)

        return write_shard

    tables = [NgramTable(folder, n, gram_shards) for n in range(1, order + 1)]
    blocks = texts.mapInArrow(count_partition, BLOCK_SCHEMA)
    for table in reversed(tables):
        blocks = _group_by_all_shards(blocks, gram_shards).applyInArrow(
            make_shard_writer(table), BLOCK_SCHEMA
        )
    blocks.collect()

    def compute_count_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            yield np.concatenate([table.tally(shard) for table in tables])

    count_stats = sum_over_partitions(
        texts.sparkSession.range(gram_shards), compute_count_stats, 6 * order
    )
    return tuple(map(tuple, count_stats.astype(np.int64).reshape(order, -1).tolist()))


def _split_by_hash_range(
    blocks: pa.Table, table: NgramTable, n_subshards: int
) -> Iterator[pa.Table]:
    """Split a shard's blocks into consecutive hash ranges. Each subshard stays compressed until it is processed."""
    if n_subshards == 1:
        yield blocks
        return
    partitioned, word_cols = [], _word_columns(table.order)
    for chunk in slices(blocks):
        columns = unpack_blocks(chunk, [*word_cols, "count"])
        partitioned.append(
            pack_blocks(
                columns,
                get_subshard_ids(
                    compute_addresses(
                        [columns[name] for name in word_cols], table.shards
                    ),
                    n_subshards,
                ),
            )
        )
    partitioned = pa.Table.from_batches(partitioned).sort_by("shard")
    offsets = np.searchsorted(
        partitioned["shard"].to_numpy(), np.arange(n_subshards + 1)
    )
    yield from (partitioned[start:stop] for start, stop in pairwise(offsets))


def _aggregate_blocks(
    blocks: pa.Table, table: NgramTable, lower_order_blocks: list[pa.RecordBatch]
) -> tuple[np.ndarray, Columns]:
    """Return distinct addresses and their summed counters. Append the next order's input to ``lower_order_blocks``."""
    counters = unpack_blocks(blocks, [*_word_columns(table.order), "count"])
    word_ids = [counters.pop(name) for name in _word_columns(table.order)]
    addresses = compute_addresses(word_ids, table.shards)
    addresses, rows, counters = sum_runs(
        addresses, counters, argsort_by_keys(addresses >> 32, addresses & _LOW_32_MASK)
    )
    # Context-only entries emit nothing, and unigrams have no lower order.
    should_emit = (counters["count"] > 0) & (table.order > 1)
    rows, counts = rows[should_emit], counters["count"][should_emit]
    word_ids = [ids.take(rows) for ids in word_ids]
    context_stats = {
        "total": counts,
        "once": counts == 1,
        "twice": counts == 2,
        "often": counts > 2,
    }
    lower_order_blocks.append(
        _build_ngram_blocks(word_ids[:-1] or word_ids, context_stats, table.shards)
    )
    lower_order_blocks.append(
        _build_ngram_blocks(
            word_ids[1:] or word_ids,
            {"count": np.ones(len(counts), bool)},
            table.shards,
        )
    )
    return addresses, counters


def _group_by_all_shards(blocks: DataFrame, n_shards: int) -> GroupedData:
    """Group blocks by shard, adding placeholder rows so that empty shards are also written."""
    all_shards = blocks.sparkSession.range(n_shards).toDF("shard")
    return blocks.unionByName(all_shards, allowMissingColumns=True).groupBy("shard")


def _word_columns(order: int) -> list[str]:
    return [f"word{i}" for i in range(order)]


def _build_ngram_blocks(
    word_ids: Sequence[np.ndarray], counters: Columns, n_shards: int
) -> pa.RecordBatch:
    """Sum counters by n-gram and pack each shard's rows, sorted by word id."""
    addresses = compute_addresses(word_ids, n_shards)
    # Build a 64-bit sort key: as many word ids as fit (for better compression), followed by hash bits.
    sort_key = np.zeros(len(addresses), np.uint64)
    free_bits = 64
    for ids in word_ids:
        if (bits := int(ids.max(initial=1)).bit_length()) <= free_bits:
            free_bits -= bits
            sort_key |= ids.astype(np.uint64) << free_bits
    sort_key |= addresses & (1 << free_bits) - 1
    sort_idx = argsort_by_keys(
        get_shard_ids(addresses).view(np.uint64) << 32 | sort_key >> 32,
        sort_key & _LOW_32_MASK,
    )
    addresses, rows, totals = sum_runs(addresses, counters, sort_idx)
    columns = {
        name: ids.take(rows)
        for name, ids in zip(_word_columns(len(word_ids)), word_ids)
    }
    return pack_blocks(columns | totals, get_shard_ids(addresses))


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
