"""Restore words obfuscated with leetspeak, spacing or repeated letters.

Obfuscation is modeled as a noisy channel. Each character in a candidate span can be kept, replaced with a
letter it resembles, or deleted. Viterbi decoding finds the output that minimizes the sum of the channel
cost and the cost under a character language model. Text outside candidate spans is not decoded.

Normal spelling also contains doubled letters, hyphens and spaces. A span with no stronger signal is therefore kept
if its spelling is common in the corpus, and is otherwise replaced only by a word that is several times as frequent.
"""

import operator
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from claimflow.llm.batches import (
    broadcast_model,
    lengths_to_offsets,
    ragged_range,
    slices,
    sum_over_partitions,
    utf8,
    with_fields,
)
from claimflow.llm.words import Words

# The letters that each digit or symbol can represent, and the separators that can be inserted between letters.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
}
SEPARATORS = " *-._"
_SEPARATORS_TO_SPACES = str.maketrans(dict.fromkeys(SEPARATORS, " "))

# Channel costs, in nats.
_SUBSTITUTION = 1.0
_LITERAL_LOOKALIKE = 2.0
_DELETION = 0.5
_KEPT_SEPARATOR = 1.0
# Log-odds penalty for a decoding that is not a common word.
_UNCOMMON_WORD_COST = 10.0
# Minimum count and corpus share for a common word. The share limits the set to a million words.
_MIN_WORD_COUNT, _MIN_WORD_SHARE = 3, 1e-6
_FREQUENT_TO_COMMON = 4

# The model conditions each letter on the previous three in its word. Symbol 0 is any non-letter; a-z follow,
# and all other letters share the remaining symbols.
_ORDER, _SYMBOLS = 4, 32
_CONTEXTS = _SYMBOLS ** (_ORDER - 1)
_PRIOR_COUNT = 4.0
_TABLE_SIZE = 0x3100
_SYMBOL_OF = np.array(
    [
        (
            ord(c) - ord("a") + 1
            if c in string.ascii_lowercase
            else 27 + ord(c) % 5 if c.isalpha() else 0
        )
        for c in map(chr, range(_TABLE_SIZE - 1))
    ]
    + [27],
    np.int32,
)
_IS_LOOKALIKE, _IS_SEPARATOR = (
    np.isin(np.arange(_TABLE_SIZE), list(map(ord, chars)))
    for chars in (LOOKALIKES, SEPARATORS)
)
_SPAN_CACHE_SIZE = 1 << 16
_WORD_COUNT_BATCH_BYTES = 16 << 20
_TEXT_BREAK = "\n\n\n"
# Bytes of text restored per batch, sized so that the working arrays fit in the CPU cache.
RESTORE_BATCH_BYTES = 1 << 19


@dataclass(frozen=True)
class SpellingModel:
    """Character n-gram costs in nats, plus the corpus's common words and their high-frequency subset."""

    costs: np.ndarray
    common_words: frozenset[str]
    frequent_words: frozenset[str]


def train_spelling_model(docs: DataFrame, text_col: str = "text") -> SpellingModel:
    """Train a spelling model from the corpus's character n-gram and word counts.

    Each n-gram order is smoothed towards the next lower order, so empty input gives a uniform model with no words.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            symbols = _SYMBOL_OF.take(code_points(_concat_texts(batch)), mode="clip")
            ngrams = symbols.copy()
            in_word = np.ones(len(symbols), bool)
            for lag in range(1, _ORDER):
                lagged_symbols = np.roll(symbols, lag)
                in_word &= lagged_symbols > 0
                ngrams += lagged_symbols * in_word * _SYMBOLS**lag
            yield np.bincount(ngrams, minlength=_SYMBOLS**_ORDER)

    texts = docs.select(utf8(text_col).alias("text"))
    ngram_counts = sum_over_partitions(texts, count_ngrams, _SYMBOLS**_ORDER).reshape(
        [_SYMBOLS] * _ORDER
    )
    probabilities = np.full(_SYMBOLS, 1 / _SYMBOLS)
    for n_marginalized in reversed(range(_ORDER)):
        counts = ngram_counts.sum(axis=tuple(range(n_marginalized)))
        probabilities = (counts + _PRIOR_COUNT * probabilities) / (
            counts.sum(axis=-1, keepdims=True) + _PRIOR_COUNT
        )
    # A letter with an empty context marks the start of a word.
    n_words = ngram_counts.ravel()[1:_SYMBOLS].sum()
    min_count = max(_MIN_WORD_COUNT, float(_MIN_WORD_SHARE * n_words))
    common = _count_words(texts, min_count)
    frequent = (
        word
        for word, count in common.items()
        if count >= _FREQUENT_TO_COMMON * min_count
    )
    return SpellingModel(
        -np.log(probabilities).astype(np.float32).ravel(),
        frozenset(common),
        frozenset(frequent),
    )


def _count_words(texts: DataFrame, min_count: float) -> dict[str, int]:
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            chunk
            for batch in batches
            for chunk in slices(batch, _WORD_COUNT_BATCH_BYTES)
        ):
            words = Words.of(
                pa.array(
                    [
                        mask_non_letters(_concat_texts(part)).encode()
                        for part in slices(batch)
                    ],
                    pa.binary(),
                )
            )
            counts = np.bincount(words.positions, minlength=len(words.spellings))
            yield pa.record_batch({"word": words.spellings, "count": counts})

    counts = (
        texts.mapInArrow(count_batches, "word binary, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    common = counts.filter(col("count") >= min_count).toArrow().to_pydict()
    return dict(zip(map(bytes.decode, common["word"]), common["count"]))


def _concat_texts(batch: pa.RecordBatch) -> str:
    return (
        b" ".join([b"", *batch["text"].to_pylist(), b""])
        .decode(errors="replace")
        .lower()
    )


def restore_texts(
    docs: DataFrame, model: SpellingModel, text_col: str = "text"
) -> DataFrame:
    """Add ``restored``, the lowercased and deobfuscated text. Null text becomes an empty string."""
    load_model = broadcast_model(docs.sparkSession, model)

    def make_kernel():
        restorer = TextRestorer(load_model())
        return lambda texts: [restorer.restore_all(texts.to_pylist())]

    return with_fields(
        docs, [utf8(text_col)], "restored string", make_kernel, RESTORE_BATCH_BYTES
    )


class TextRestorer:
    """A per-task decoder with an LRU cache of decoded spans."""

    def __init__(self, model: SpellingModel) -> None:
        self._costs = memoryview(model.costs)
        self._common = model.common_words
        self._frequent = model.frequent_words
        self._frequent_array = pa.array(self._frequent, pa.string())
        self._frequent_outlines = set(map(_collapse_repeated_chars, self._frequent))
        self._decode = lru_cache(_SPAN_CACHE_SIZE)(self._read)

    def restore(self, raw_text: bytes) -> str:
        return self.restore_all([raw_text])[0]

    def restore_all(self, raw_texts: Sequence[bytes]) -> list[str]:
        """Restore a batch of texts, joined with newlines so that no span crosses a text boundary."""
        texts = [raw_text.decode(errors="replace").lower() for raw_text in raw_texts]
        text, ends = _TEXT_BREAK.join(texts), np.cumsum(
            [len(text) + len(_TEXT_BREAK) for text in texts]
        )
        spans = sorted(
            [*find_obfuscated_spans(text), *self._split_words(text)],
            key=lambda span: (span[0], -span[1]),
        )
        parts = []
        cursor = 0
        length_deltas = np.zeros(len(texts), np.int64)
        for start, end, has_strong_signal in spans:
            if (
                start >= cursor
                and (
                    decoded := self._decode(span := text[start:end], has_strong_signal)
                )
                != span
            ):
                parts += [text[cursor:start], decoded]
                length_deltas[ends.searchsorted(end)] += len(decoded) - len(span)
                cursor = end
        restored = "".join([*parts, text[cursor:]])
        offsets = [0, *(ends + np.cumsum(length_deltas)).tolist()]
        return [
            restored[start : end - len(_TEXT_BREAK)] for start, end in pairwise(offsets)
        ]

    def decode(self, span: str) -> str:
        """Return the text of the lowest-cost path through the span's lattice."""
        return min(self._cheapest_paths(span), key=operator.itemgetter(0))[1]

    def _split_words(self, text: str) -> Iterator[tuple[int, int, bool]]:
        """Yield spans where a single space splits a frequent word into two parts that are not both common words."""
        words = pc.split_pattern(pa.array([mask_non_letters(text)]), " ").flatten()
        lengths = pc.utf8_length(words).to_numpy()
        starts, indices = lengths_to_offsets(lengths + 1), np.flatnonzero(
            (lengths[:-1] > 0) & (lengths[1:] > 0)
        )
        joined = pc.binary_join_element_wise(
            words.take(indices), words.take(indices + 1), ""
        )
        indices = indices[
            pc.is_in(joined, self._frequent_array).to_numpy(zero_copy_only=False)
        ]
        left_words, right_words = (
            words.take(side).to_numpy(zero_copy_only=False)
            for side in (indices, indices + 1)
        )
        for start, left, right in zip(
            starts[indices].tolist(), left_words, right_words
        ):
            if (
                not (left in self._common and right in self._common)
                and text[start + len(left)] == " "
            ):
                yield start, start + len(left) + 1 + len(right), False

    def _read(self, span: str, has_strong_signal: bool) -> str:
        if has_strong_signal:
            paths = self._cheapest_paths(span)
            return min(
                paths,
                key=lambda path: path[0]
                + _UNCOMMON_WORD_COST * (path[1] not in self._common),
            )[1]
        parts = span.translate(_SEPARATORS_TO_SPACES).split()
        if len(parts) <= 2 and self._common.issuperset(parts):
            return span
        # Without lookalikes the only edit is deletion, so a cheap check usually rules out every frequent word.
        if (letters := "".join(parts)).isalpha() and _collapse_repeated_chars(
            letters
        ) not in self._frequent_outlines:
            return span
        candidates = [
            path for path in self._cheapest_paths(span) if path[1] in self._frequent
        ]
        return (
            min([(self._literal_cost(span), span), *candidates])[1]
            if candidates
            else span
        )

    def _literal_cost(self, span: str) -> float:
        cost, context = 0.0, 0
        for character in span:
            symbol = int(_SYMBOL_OF[min(ord(character), _TABLE_SIZE - 1)])
            ngram = context * _SYMBOLS + symbol
            cost += readings("", character)[0][1] + self._costs[ngram]
            context = ngram % _CONTEXTS if symbol else 0
        return cost + self._costs[context * _SYMBOLS]

    def _cheapest_paths(self, span: str) -> Iterator[tuple[float, str]]:
        """Yield the cost and text of the Viterbi path to each final state. States are n-gram contexts."""
        paths: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
        for previous, character in zip(f"\n{span}", span):
            next_paths: dict[int, tuple[float, tuple | None]] = {}
            for output_char, channel_cost in readings(previous, character):
                symbol = (
                    int(_SYMBOL_OF[min(ord(output_char), _TABLE_SIZE - 1)])
                    if output_char
                    else None
                )
                for context, (cost, backpointer) in paths.items():
                    cost += channel_cost
                    if output_char:
                        ngram = context * _SYMBOLS + symbol
                        cost = cost + self._costs[ngram]
                        backpointer = (backpointer, output_char)
                        context = ngram % _CONTEXTS if symbol else 0
                    if context not in next_paths or cost < next_paths[context][0]:
                        next_paths[context] = (cost, backpointer)
            paths = next_paths
        for context, (cost, backpointer) in paths.items():
            reversed_chars = []
            while backpointer:
                backpointer, output_char = backpointer
                reversed_chars.append(output_char)
            yield cost + self._costs[context * _SYMBOLS], "".join(
                reversed(reversed_chars)
            )


def readings(previous: str, character: str) -> list[tuple[str, float]]:
    """Return the candidate decodings of a character with their channel costs, starting with the character itself."""
    if character in SEPARATORS:
        return [(character, _KEPT_SEPARATOR), ("", _DELETION)]
    arcs = [(character, _LITERAL_LOOKALIKE if character in LOOKALIKES else 0.0)]
    arcs += [(letter, _SUBSTITUTION) for letter in LOOKALIKES.get(character, "")]
    return arcs + [("", _DELETION)] * (character == previous)


def find_obfuscated_spans(text: str) -> list[tuple[int, int, bool]]:
    """Return ``(start, end, has_strong_signal)`` for each word that may be obfuscated.

    Strong signals are letters mixed with lookalikes, a tripled letter, or a word spelled out letter by letter.
    Weak signals are a doubled letter or internal separators. A word may contain any run of separators, but a
    run that includes a space must lie between single characters.

    Trailing exclamation marks, standalone pipes and runs of three identical symbols are decoration, not letters.
    """
    chars = code_points(f"{_TEXT_BREAK}{text}{_TEXT_BREAK}")
    is_letter = _SYMBOL_OF.take(chars, mode="clip") > 0
    is_lookalike = _IS_LOOKALIKE.take(chars, mode="clip")
    is_separator = _IS_SEPARATOR.take(chars, mode="clip")
    is_tripled = (chars == _lag(chars)) & (chars == _lead(chars))
    is_decoration = (is_tripled | _lag(is_tripled) | _lead(is_tripled)) & (
        (chars < ord("0")) | (chars > ord("9"))
    )
    is_lookalike &= ~is_decoration & ((chars != ord("!")) | _lead(is_letter))
    is_word_char = is_letter | is_lookalike
    is_single = (
        is_word_char & ~_lag(is_word_char) & ~_lead(is_word_char) & (chars != ord("|"))
    )
    is_gap = is_separator & _lag(is_single) & _lead(is_single)
    strong_signal = (is_lookalike & (_lag(is_letter) | _lead(is_letter))) | (
        is_letter & (is_tripled | (_lag(is_gap) & _lead(is_gap)))
    )
    strong_signal |= (
        is_lookalike
        & _lag(is_gap)
        & _lead(is_gap)
        & (_lag(_lag(is_letter)) | _lead(_lead(is_letter)))
    )

    starts, ends = np.flatnonzero(is_separator != _lag(is_separator)).reshape(-1, 2).T
    space_counts = np.cumsum(chars == ord(" "), dtype=np.int32)
    has_no_space = space_counts[ends] == space_counts[starts - 1]
    is_internal = (is_single[starts - 1] & is_single[ends]) | (
        has_no_space & is_word_char[starts - 1] & is_word_char[ends]
    )
    starts = starts[is_internal]
    ends = ends[is_internal]
    any_signal = strong_signal | (is_letter & (chars == _lag(chars)))
    any_signal[starts[is_letter[starts - 1] | is_letter[ends]]] = True
    if not any_signal.any():
        return []
    in_word = is_word_char.copy()
    in_word[ragged_range(starts, ends - starts)] = True
    bounds = np.flatnonzero(in_word != _lag(in_word))
    is_candidate, has_strong_signal = (
        np.logical_or.reduceat(mask, bounds)[::2]
        for mask in (any_signal, strong_signal)
    )
    return list(
        zip(
            *(bounds.reshape(-1, 2)[is_candidate] - len(_TEXT_BREAK)).T.tolist(),
            has_strong_signal[is_candidate].tolist(),
        )
    )


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.int32)


def mask_non_letters(text: str) -> str:
    """Replace every non-letter in a lowercase text with a space."""
    chars = code_points(text)
    return (
        np.where(_SYMBOL_OF.take(chars, mode="clip") > 0, chars, ord(" "))
        .tobytes()
        .decode("utf-32-le")
    )


def _collapse_repeated_chars(word: str) -> str:
    return "".join([letter for letter, _ in groupby(word)])


def _lag(values: np.ndarray) -> np.ndarray:
    return np.concatenate([values[:1], values[:-1]])


def _lead(values: np.ndarray) -> np.ndarray:
    return np.concatenate([values[1:], values[-1:]])
