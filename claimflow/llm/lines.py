"""Split texts into lines, each keyed by a hash of its host and its normalized words."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from claimflow.llm.batches import lengths_to_offsets, ragged_range, splitmix64
from claimflow.llm.words import Words

_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")


@dataclass(frozen=True)
class Lines:
    """The ordered lines of a batch of texts, including blank lines, and the hashes of all their words.

    Lines from the same host have equal ``keys`` if they differ only in ASCII case, digit values or whitespace.
    """

    spellings: pa.Array
    per_text: np.ndarray
    n_words: np.ndarray
    keys: np.ndarray
    word_hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, host_hashes: pa.Array) -> "Lines":
        split_texts = pc.split_pattern(texts, b"\n")
        raw_lines = split_texts.flatten()
        lines_per_text = pc.list_value_length(split_texts).to_numpy()
        words = Words.lower_cased(raw_lines)
        normalized = (word.translate(_DIGITS_TO_ZERO) for word in words.distinct)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, normalized), np.uint64)[
            words.positions
        ]
        positions = ragged_range(
            np.zeros(len(raw_lines), np.int64), words.per_text
        ).view(np.uint64)
        line_hashes = np.diff(
            lengths_to_offsets(splitmix64(hashes + positions).view(np.int64))[
                lengths_to_offsets(words.per_text)
            ]
        )
        keys = splitmix64(
            line_hashes ^ np.repeat(host_hashes.to_numpy(), lines_per_text)
        ).view(np.int64)
        return cls(raw_lines, lines_per_text, words.per_text, keys, hashes)

    def by_text(self, values: np.ndarray | pa.Array, mask: np.ndarray) -> pa.ListArray:
        """Filter per-line values by ``mask`` and group them into one list per text."""
        offsets = lengths_to_offsets(mask)[lengths_to_offsets(self.per_text)].astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, pa.array(values).filter(mask))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-line values for each text."""
        return np.diff(lengths_to_offsets(values)[lengths_to_offsets(self.per_text)])
