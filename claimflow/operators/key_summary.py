"""A Bloom filter over the ledger's keys, stored as a table.

A filter for a large ledger would be too big to broadcast. Here all bits of a key fall in one 64-bit
word, and each word is a row, so building the filter is an aggregation and probing it is a join. It
takes about two bytes per key and has a false positive rate well under 1%.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_or, col, lit, pmod, xxhash64

from claimflow.operators.joins import spread_join
from claimflow.operators.narrowing import bloom_bit_mask
from claimflow.schemas import LONG, table
from claimflow.sources.parquet import read_parquet, write_table

_KEY_COLUMNS = ["contract_id", "nse_id"]
_KEYS_PER_WORD = 4
_SCHEMA = table(word=LONG, bits=LONG, word_count=LONG)


@dataclass(frozen=True)
class KeySummary:
    words: DataFrame
    word_count: int

    @classmethod
    def build(cls, keys: DataFrame, folder: str) -> "KeySummary":
        """Build a Bloom filter over ``contract_id`` and ``nse_id`` and write it to ``folder``."""
        word_count = keys.count() // _KEYS_PER_WORD + 1
        words = keys.groupBy(_bloom_word_index(word_count).alias("word")).agg(
            bit_or(_bloom_bit_mask()).alias("bits")
        )
        return cls(
            write_table(
                words.withColumn("word_count", lit(word_count).cast(LONG)), folder
            ),
            word_count,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KeySummary":
        """Load a filter written by an earlier run. It does not cover keys stored since it was built."""
        words = read_parquet(spark, folder, _SCHEMA)
        first_row = words.first()
        return cls(words, first_row.word_count if first_row else 1)

    def screen(self, df: DataFrame) -> DataFrame:
        """Add ``maybe_stored``, which is true for every key in the filter and for a few false positives."""
        probes = df.withColumns(
            {"word": _bloom_word_index(self.word_count), "wanted": _bloom_bit_mask()}
        )
        all_bits_set = col("bits").bitwiseAND(col("wanted")).eqNullSafe(col("wanted"))
        return spread_join(probes, self.words, ["word"], "left").select(
            *df.columns, all_bits_set.alias("maybe_stored")
        )


def _bloom_word_index(word_count: int) -> Column:
    return pmod(xxhash64(*_KEY_COLUMNS), lit(word_count))


def _bloom_bit_mask() -> Column:
    return bloom_bit_mask(xxhash64(lit("bits"), *_KEY_COLUMNS))
