"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. A trigram is encoded by binding its letter vectors: each is
permuted by position, and the three are multiplied. A text's profile bundles (sums) its trigram vectors, and a
language's prototype bundles those of all its texts. The prediction is the language with the highest cosine similarity.

A trigram that occurs c times has weight sqrt(c), so repeated lines and heavily duplicated texts do not
dominate a profile. Texts are lower-cased and NFC-normalized. Combining marks attached to a letter, such as
Indic vowel signs, count as letters, and each run of other characters collapses to a single space.
Letter vectors are derived from the code point and the seed, so every script is supported.
"""

import re
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_sort, col, collect_list, struct

from claimflow.llm.batches import (
    broadcast_model,
    lengths_to_offsets,
    run_bounds,
    splitmix64,
    slices,
    utf8,
    with_fields,
)

UNDETERMINED = "und"
# More distinct labels than real languages suggests the wrong column. This also caps the broadcast size.
MAX_LANGUAGES = 8192
_GRAM_LETTERS, _LETTER_BITS = 3, 21
_NGRAMS_PER_BATCH = 256
_TEXTS_PER_BATCH = 512
_FIRST_COMBINING_MARK = 0x300
# NFC takes quadratic time on runs of combining marks, so split runs at 30, as in Unicode's stream-safe format.
_LONG_SYMBOL_RUN = re.compile(r"([^\x00-\u02ff\w]{30})")


@dataclass(frozen=True)
class HypervectorSpace:
    """Seeded random letter vectors. Increasing ``dimensions`` (a multiple of 64) reduces noise in cosine similarity."""

    dimensions: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions % 64 or self.dimensions < 64 * _GRAM_LETTERS:
            raise ValueError(
                f"dimensions must be a multiple of 64, from {64 * _GRAM_LETTERS} on"
            )

    def letters(self, code_points: np.ndarray) -> np.ndarray:
        """Return one bit-packed vector per letter, with 64 components per integer; a set bit represents -1."""
        letter_seeds = splitmix64(
            splitmix64(code_points) ^ splitmix64(np.array([self.seed]))
        )
        return splitmix64(
            letter_seeds[:, None] + np.arange(self.dimensions // 64, dtype=np.uint64)
        )

    def bind(self, trigrams: np.ndarray) -> np.ndarray:
        """Return each trigram's vector. The permutation rotates by 64 components, and XOR multiplies the signs."""
        packed = np.zeros((len(trigrams), self.dimensions // 64), np.uint64)
        for position in range(_GRAM_LETTERS):
            letters, inverse = np.unique(
                trigrams >> position * _LETTER_BITS & (1 << _LETTER_BITS) - 1,
                return_inverse=True,
            )
            packed ^= np.roll(self.letters(letters), position, axis=1)[inverse]
        return (
            1 - 2 * np.unpackbits(packed.view(np.uint8), axis=1).view(np.int8)
        ).astype(np.float32)

    def bundle(
        self,
        group_ids: np.ndarray,
        trigrams: np.ndarray,
        counts: np.ndarray,
        n_groups: int,
    ) -> np.ndarray:
        """Build a profile for each group (text or language) from the counts of its distinct trigrams.

        Each trigram is bound once across all groups, in small batches to limit memory use.
        """
        encoded = pa.array(trigrams).dictionary_encode()
        distinct, (batch_ids, columns) = encoded.dictionary.to_numpy(), np.divmod(
            encoded.indices, _NGRAMS_PER_BATCH
        )
        sort_idx = np.argsort(
            batch_ids.astype(np.min_scalar_type(batch_ids.max(initial=0))),
            kind="stable",
        )
        profiles = np.zeros((n_groups, self.dimensions), np.float32)
        for batch_id, entries in enumerate(
            np.split(sort_idx, np.cumsum(np.bincount(batch_ids))[:-1])
        ):
            vectors = self.bind(
                distinct[
                    batch_id * _NGRAMS_PER_BATCH : (batch_id + 1) * _NGRAMS_PER_BATCH
                ]
            )
            weights = np.zeros((n_groups, len(vectors)), np.float32)
            weights[group_ids[entries], columns[entries]] = np.sqrt(counts[entries])
            active_groups = np.flatnonzero(np.bincount(group_ids[entries]))
            profiles[active_groups] += weights[active_groups] @ vectors
        return profiles


@dataclass(frozen=True)
class LanguageProfiles:
    """The learned languages in alphabetical order, each with a unit-length prototype vector."""

    space: HypervectorSpace
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def nearest(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's nearest language and its cosine similarity, with negative values clipped to 0."""
        text_ids, trigrams, counts = _count_trigrams(texts, np.arange(len(texts)))
        similarities = (
            _l2_normalize(self.space.bundle(text_ids, trigrams, counts, len(texts)))
            @ self.prototypes.T
        )
        languages = np.full(len(texts), UNDETERMINED, object)
        if self.languages:
            rows_with_letters = np.flatnonzero(np.bincount(text_ids))
            languages[rows_with_letters] = np.array(self.languages, object)[
                similarities[rows_with_letters].argmax(axis=1)
            ]
        return languages, similarities.max(axis=1, initial=0).clip(max=1).astype(
            np.float64
        )


def fit_language_profiles(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    space: HypervectorSpace = HypervectorSpace(),
) -> LanguageProfiles:
    """Fit one prototype per language from all its texts, without truncation.

    Rows with a null language or no letters are ignored, and duplicates are counted each time. Empty input
    yields a model with no languages. Counts are pre-aggregated before the shuffle and partitioned by language
    and trigram, so a dominant language causes no skew. Only one vector per language is collected to the driver.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in slices(batch)):
            langs = chunk["lang"].dictionary_encode()
            lang_ids, trigrams, counts = _count_trigrams(
                chunk["text"].to_pylist(), langs.indices.to_numpy()
            )
            yield pa.record_batch(
                {
                    "lang": langs.dictionary.take(lang_ids),
                    "gram": trigrams,
                    "count": counts,
                }
            )

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, trigrams, counts = (
                batch["lang"].dictionary_encode(),
                batch["gram"],
                batch["count"],
            )
            profiles = space.bundle(
                *(array.to_numpy() for array in (langs.indices, trigrams, counts)),
                len(langs.dictionary),
            )
            for lang, profile in zip(langs.dictionary.to_pylist(), profiles):
                sums[lang] = sums.get(lang, 0) + profile.astype(np.float64)
        for lang, total in sums.items():
            yield pa.record_batch(
                {
                    "lang": [lang] * len(total),
                    "component": np.arange(len(total)),
                    "value": total,
                }
            )

    labelled = docs.select(
        col(lang_col).cast("string").alias("lang"), utf8(text_col).alias("text")
    ).dropna()
    partial_counts = labelled.mapInArrow(
        count_partition, "lang string, gram long, count long"
    )
    trigram_counts = partial_counts.groupBy("lang", "gram").agg(
        F.sum("count").alias("count")
    )
    partial_profiles = trigram_counts.mapInArrow(
        bundle_partition, "lang string, component long, value double"
    )
    components = partial_profiles.groupBy("lang", "component").agg(
        F.sum("value").cast("float").alias("value")
    )
    vector = array_sort(collect_list(struct("component", "value")))["value"]
    lang_vectors = (
        components.groupBy("lang")
        .agg(vector.alias("vector"))
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if len(lang_vectors) > MAX_LANGUAGES:
        raise ValueError(
            f"{lang_col} has more than {MAX_LANGUAGES} values, so it does not name languages"
        )
    prototypes = (
        pc.list_flatten(lang_vectors["vector"]).to_numpy().reshape(-1, space.dimensions)
    )
    return LanguageProfiles(
        space, tuple(lang_vectors["lang"].to_pylist()), _l2_normalize(prototypes)
    )


def identify_languages(
    docs: DataFrame, model: LanguageProfiles, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the language with the nearest prototype, and ``score``, its cosine similarity in [0, 1].

    Each text is scored independently. A null text or one with no letters gets ``und`` with score 0, as does
    every text if the model has no languages. Ties are broken alphabetically.

    Every row is scored, including duplicates and rows with a null id. Empty input returns no rows.
    Texts are never truncated. Other columns are preserved unless an output column has the same name.
    """
    load_model = broadcast_model(docs.sparkSession, model)

    def kernel(profiles: LanguageProfiles, texts: pa.Array) -> list[np.ndarray]:
        batches = (
            texts[start : start + _TEXTS_PER_BATCH].to_pylist()
            for start in range(0, len(texts), _TEXTS_PER_BATCH)
        )
        return [
            np.concatenate(column) for column in zip(*map(profiles.nearest, batches))
        ]

    return with_fields(
        docs,
        [utf8(text_col)],
        "lang_pred string, score double",
        lambda: partial(kernel, load_model()),
    )


def _count_trigrams(
    texts: Sequence[bytes], group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count trigrams per group, returning (group ids, trigrams, counts). A trigram packs three code points in an int64."""
    padded = [
        f" {_normalize_nfc(text.decode(errors='replace').lower())}" for text in texts
    ]
    code_points = np.frombuffer("".join([*padded, " "]).encode("utf-32-le"), np.uint32)
    is_letter = _is_letter_or_attached_mark(code_points)
    # Keep only the first character of each non-letter run, so adjacent texts share one boundary space.
    keep_idx = np.flatnonzero(is_letter | np.r_[True, is_letter[:-1]])
    symbols = np.where(is_letter, code_points, ord(" "))[keep_idx].astype(np.int64)
    text_lengths = np.diff(
        np.searchsorted(
            keep_idx, lengths_to_offsets([len(text) for text in padded]), side="right"
        )
    )
    trigrams = (symbols[:-2] << _LETTER_BITS | symbols[1:-1]) << _LETTER_BITS | symbols[
        2:
    ]
    text_ids = np.repeat(np.arange(len(texts), dtype=np.int32), text_lengths)
    is_same_text = text_ids[:-1] == text_ids[1:]
    encoded = pa.array(trigrams[is_same_text]).dictionary_encode()
    keys = (
        group_ids.astype(np.int64)[text_ids[1:][is_same_text]] << 32
        | encoded.indices.to_numpy()
    )
    keys, counts = np.unique(keys, return_counts=True)
    return keys >> 32, encoded.dictionary.to_numpy()[keys & 0xFFFFFFFF], counts


def _normalize_nfc(text: str) -> str:
    if text.isascii():
        return text
    return "".join(
        unicodedata.normalize("NFC", segment)
        for segment in _LONG_SYMBOL_RUN.split(text)
    )


def _is_letter_or_attached_mark(code_points: np.ndarray) -> np.ndarray:
    """Return a mask of the code points that are letters or combining marks attached to a letter."""
    mask = np.strings.isalpha(
        np.arange(code_points.max() + 1, dtype=np.uint32).view("U1")
    )[code_points]
    candidate_idx = np.flatnonzero(~mask & (code_points >= _FIRST_COMBINING_MARK))
    distinct, inverse = np.unique(code_points[candidate_idx], return_inverse=True)
    mark_idx = candidate_idx[
        np.array(
            [
                unicodedata.category(chr(code_point))[0] == "M"
                for code_point in distinct
            ],
            bool,
        )[inverse]
    ]
    run_offsets = run_bounds(mark_idx - np.arange(len(mark_idx)))
    mask[mark_idx] = np.repeat(
        mask[mark_idx[run_offsets[:-1]] - 1], np.diff(run_offsets)
    )
    return mask


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
