"""Prefilter a large table to the rows that share a key with a batch, without shuffling the other rows."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    get,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from claimflow.operators.joins import build_lookup_table
from claimflow.sources.sizes import is_broadcastable

# The Bloom filter is capped at 32 MiB, so its false positive rate degrades beyond this many keys.
BLOOM_KEYS = 30_000_000
_MAX_BLOOM_WORDS = 1 << 22
_KEYS_PER_WORD = 2
_BITS_PER_KEY = 5


def bloom_bit_mask(hash_value: Column) -> Column:
    """Return the mask of bits that a key sets in its Bloom filter word, derived from a hash of the key."""
    mask = lit(0).cast("long")
    for index in range(_BITS_PER_KEY):
        position = shiftright(hash_value, 6 * index).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), position))
    return mask


def prefilter_by_key_hash(
    df: DataFrame, key_hash: Column, hashes: DataFrame
) -> DataFrame:
    """Keep the rows whose ``key_hash`` is in the materialized table ``hashes``, allowing false positives.

    Other rows are dropped map-side, without a shuffle. If ``hashes`` is too large to broadcast, it is sent
    to the tasks as a Bloom filter of bounded size.
    """
    hashes = hashes.select("key_hash")
    if is_broadcastable(hashes):
        return (
            df.withColumn("key_hash", key_hash)
            .join(hashes, "key_hash", "left_semi")
            .drop("key_hash")
        )

    word_count = min(hashes.count() // _KEYS_PER_WORD + 1, _MAX_BLOOM_WORDS)
    word_index = pmod("key_hash", lit(word_count)).alias("word")
    nonzero_words = (
        hashes.groupBy(word_index)
        .agg(bit_or(bloom_bit_mask(xxhash64("key_hash"))).alias("bits"))
        .toArrow()
    )
    words = np.zeros(word_count, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    bloom = df.sparkSession.createDataFrame(pa.table({"words": [words]})).scalar()
    mask = bloom_bit_mask(xxhash64(key_hash))
    return df.filter(
        get(bloom, pmod(key_hash, lit(word_count)).cast("int")).bitwiseAND(mask) == mask
    )


def filter_bucketed_by_key_hash(bucketed: DataFrame, hashes: DataFrame) -> DataFrame:
    """Filter a table bucketed by ``key_hash`` to the rows whose hash is in the materialized table ``hashes``.

    Only ``hashes`` is broadcast or shuffled, whatever its size; the bucketed side is neither shuffled nor sorted.
    """
    hashes = hashes.select("key_hash")
    build_side = (
        hashes
        if is_broadcastable(hashes)
        else build_lookup_table(hashes, ["key_hash"]).hint("shuffle_hash")
    )
    return bucketed.join(build_side, "key_hash", "left_semi").drop("key_hash")
