"""Whitespace tokenization. A word is a run of characters between ASCII whitespace, as in ``bytes.split``."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text_col: str) -> Column:
    """Count the words in a text column, returning 0 for null."""
    return coalesce(regexp_count(text_col, lit(WORD_PATTERN)), lit(0)).cast("long")


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts, in order. The dictionary may hold one unused empty entry."""

    spellings: pa.Array
    positions: np.ndarray
    per_text: np.ndarray

    @property
    def distinct(self) -> np.ndarray:
        """The distinct words as Python ``bytes`` objects."""
        return self.spellings.to_numpy(zero_copy_only=False)

    @classmethod
    def lower_cased(cls, texts: pa.Array) -> "Words":
        """Tokenize an array of UTF-8 byte strings after lowercasing A-Z."""
        return cls.of(pc.ascii_lower(texts.view(pa.string())))

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize an array of UTF-8 byte strings."""
        tokens = pc.ascii_split_whitespace(texts.view(pa.string()))
        encoded = tokens.flatten().view(pa.binary()).dictionary_encode()
        token_ids = encoded.indices.to_numpy()
        token_counts = pc.list_value_length(tokens).to_numpy()
        # Drop the empty tokens produced by leading or trailing whitespace.
        empty_indices = np.flatnonzero(
            token_ids == encoded.dictionary.index(b"").as_py()
        )
        text_indices = np.searchsorted(
            np.cumsum(token_counts), empty_indices, side="right"
        )
        token_counts = token_counts - np.bincount(text_indices, minlength=len(texts))
        return cls(
            encoded.dictionary, np.delete(token_ids, empty_indices), token_counts
        )


def count_words_in_repeated_windows(words: list[bytes], ngram_size: int = 3) -> int:
    """Count the words covered by any repeated n-gram, including its first occurrence."""
    first_seen: dict[tuple[bytes, ...], int] = {}
    ngrams = zip(*(words[offset:] for offset in range(ngram_size)))
    first_indices = np.fromiter(
        map(first_seen.setdefault, ngrams, range(len(words))), np.int64
    )
    if len(first_seen) == len(first_indices):
        return 0
    is_repeated = np.bincount(first_indices)[first_indices] > 1
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(ngram_size))))
