"""Byte-level BPE encoding and decoding with the ``tokenizers`` library, over Arrow batches.

The library operates on characters, so each byte is mapped to a printable character, and decoding inverts
that mapping. A token can end inside a multi-byte character, so bytes are concatenated before they are decoded
as UTF-8. Texts are pre-tokenized with the library's byte-level regex, and there are no special tokens.
"""

import base64
import json
import os
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from claimflow.llm.batches import as_byte_view, lengths_to_offsets, utf8, with_fields
from claimflow.sources.folders import read_text

# Printable bytes map to themselves. The rest map to consecutive code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE = sorted(set(range(256)) - set(_PRINTABLE))
BYTE_TO_CHARACTER = {byte: byte for byte in _PRINTABLE} | {
    byte: 256 + i for i, byte in enumerate(_NON_PRINTABLE)
}
CHARACTER_TO_BYTE = {character: byte for byte, character in BYTE_TO_CHARACTER.items()}

# Lookup table of the bytes that can start a UTF-8 whitespace character.
MAY_BEGIN_SPACE = np.isin(
    np.arange(256), [*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))
_CHUNKS_PER_CALL = 1024
_CHUNK_CACHE_SIZE = 500_000


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE model, serialized in the ``tokenizers`` JSON format."""

    definition: str

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Read a tokenizer JSON file, or a rank file with one base64-encoded token and its id per line."""
        if path.endswith(".json"):
            return cls.from_json(read_text(spark, path))
        fields = read_text(spark, path).split()
        return cls.from_ranks(
            {
                base64.b64decode(token): int(rank)
                for token, rank in zip(fields[::2], fields[1::2])
            }
        )

    @classmethod
    def from_json(cls, definition: str) -> "Vocabulary":
        tokenizer = Tokenizer.from_str(definition)
        pre_tokenizer = tokenizer.pre_tokenizer
        is_byte_level = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
        )
        if not (
            isinstance(tokenizer.model, models.BPE)
            and is_byte_level
            and tokenizer.normalizer is None
        ):
            raise ValueError(
                "the tokenizer must be a byte-level BPE with the usual split and no normalizer"
            )
        return cls(tokenizer.to_str())

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> "Vocabulary":
        """Build a model that always merges the adjacent pair whose concatenated bytes have the lowest rank."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        vocab = {
            token.decode("latin-1").translate(BYTE_TO_CHARACTER): rank
            for token, rank in ranks.items()
        }
        splits = (
            (token[:i], token[i:])
            for token in sorted(vocab, key=vocab.get)
            for i in range(1, len(token))
        )
        merges = [
            (left, right) for left, right in splits if left in vocab and right in vocab
        ]
        tokenizer = Tokenizer(models.BPE(vocab, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return cls(tokenizer.to_str())


class Codec:
    """A per-task tokenizer with a lookup table from token id to bytes."""

    def __init__(self, definition: str) -> None:
        # Disable parallelism because Spark already runs one task per core. Also disable the library's word
        # cache: it is redundant here, and each thread retains it after the tokenizer is freed.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        model = json.loads(definition)["model"]
        merges = list(map(tuple, model["merges"]))
        ignore_merges = model["ignore_merges"]
        self.tokenizer = Tokenizer(
            models.BPE(
                model["vocab"], merges, cache_capacity=0, ignore_merges=ignore_merges
            )
        )
        self.tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self._met = pa.array([], pa.binary())
        self._met_ids = pa.array([], pa.list_(pa.int32()))

    @cached_property
    def token_bytes(self) -> pa.Array:
        id_to_token = {
            rank: token for token, rank in self.tokenizer.get_vocab().items()
        }
        tokens = (id_to_token.get(rank) for rank in range(max(id_to_token) + 1))
        return pa.array(
            [t and t.translate(CHARACTER_TO_BYTE).encode("latin-1") for t in tokens],
            pa.binary(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Only chunks missing from the task's cache are tokenized."""
        chunks, chunk_offsets = _split_into_chunks(texts)
        encoded = chunks.dictionary_encode()
        if len(self._met) > _CHUNK_CACHE_SIZE:
            self._met, self._met_ids = self._met[:0], self._met_ids[:0]
        cache_indices = (
            pc.index_in(encoded.dictionary, self._met).fill_null(-1).to_numpy().copy()
        )
        uncached = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._met) + np.arange(len(uncached))
        batches = (
            uncached[start : start + _CHUNKS_PER_CALL]
            for start in range(0, len(uncached), _CHUNKS_PER_CALL)
        )
        self._met = pa.concat_arrays([self._met, uncached])
        self._met_ids = pa.concat_arrays(
            [self._met_ids, *map(self.encode_each, batches)]
        )
        pa.default_memory_pool().release_unused()
        ids_per_chunk = self._met_ids.take(cache_indices[encoded.indices.to_numpy()])
        return pa.ListArray.from_arrays(
            ids_per_chunk.offsets.take(chunk_offsets), ids_per_chunk.values
        )

    def encode_each(self, chunks: pa.Array) -> pa.ListArray:
        """Return the token ids of each chunk, bypassing the cache."""
        texts = [
            chunk.decode(errors="replace")
            for chunk in chunks.to_numpy(zero_copy_only=False)
        ]
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], self._met_ids.type)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if it contains a null or unknown id."""
        flat_ids = ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(
                pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.token_bytes))
            ),
            flat_ids,
            None,
        )
        return pc.binary_join(
            _unflatten_like(ids, self.token_bytes.take(valid_ids)), b""
        )

    def character_spans(self, ids: pa.ListArray) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each token's start and end offsets in code points. Tokens that split a character all span it."""
        tokens = self.token_bytes.take(ids.flatten())
        byte_offsets = lengths_to_offsets(pc.binary_length(tokens).to_numpy())
        is_char_start = as_byte_view(tokens) & 0xC0 != 0x80
        char_offsets = lengths_to_offsets(is_char_start)[byte_offsets]
        lengths = pc.list_value_length(ids).to_numpy()
        text_starts = np.repeat(char_offsets[lengths_to_offsets(lengths)[:-1]], lengths)
        starts = char_offsets[:-1] - ~is_char_start[byte_offsets[:-1]] - text_starts
        return tuple(
            _unflatten_like(ids, pa.array(offsets, pa.int32()))
            for offsets in (starts, char_offsets[1:] - text_starts)
        )


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    offsets: bool = False,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Add ``token_ids`` and the token count ``n_tokens``. Null or empty text produces no tokens.

    The ids are an array or, if ``packed`` is set, one binary value of little-endian unsigned 32-bit integers.
    ``offsets`` adds ``token_starts`` and ``token_ends`` as code point offsets into the text. ``round_trip``
    decodes the ids in the same pass and adds the bytes as ``decoded``. Invalid UTF-8 bytes are encoded
    as U+FFFD.

    Every row is processed, including duplicates and rows with a null id, and empty input returns no rows.
    Texts are never truncated. Other columns are preserved unless an output column has the same name.
    """
    fields = [f"token_ids {'binary' if packed else 'array<int>'}", "n_tokens long"]
    fields += ["token_starts array<int>", "token_ends array<int>"] * offsets + [
        "decoded binary"
    ] * round_trip
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(
        vocabulary.definition
    )

    def make_kernel():
        codec = Codec(broadcast_definition.value)

        def kernel(texts: pa.Array) -> Sequence[pa.Array]:
            ids = codec.encode(texts)
            columns = [
                _pack_ids(ids) if packed else ids,
                pc.list_value_length(ids).cast(pa.int64()),
            ]
            columns += codec.character_spans(ids) if offsets else []
            return columns + ([codec.decode(ids)] if round_trip else [])

        return kernel

    return with_fields(docs, [utf8(text_col)], ", ".join(fields), make_kernel)


def decode_tokens(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode arrays of token ids, adding the raw bytes as ``decoded`` and the string as ``decoded_text``.

    If slicing the ids has split a character, the text contains U+FFFD but the bytes are exact. A null
    array is treated as empty. Both columns are null if any id is null or out of vocabulary.
    """
    broadcast_definition = df.sparkSession.sparkContext.broadcast(vocabulary.definition)

    def make_kernel():
        codec = Codec(broadcast_definition.value)
        return lambda ids: [codec.decode(ids)]

    ids = coalesce(col(ids_col).try_cast("array<int>"), array().cast("array<int>"))
    decoded_df = with_fields(df, [ids], "decoded binary", make_kernel)
    return decoded_df.withColumn(
        "decoded_text", make_valid_utf8(col("decoded").cast("string"))
    )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into independently encodable chunks. Return the chunks and each text's offset into them.

    The pre-tokenizer regex always starts a match at a space followed by non-whitespace, and at punctuation
    that follows a letter. Matches before such a boundary do not depend on the text after it.
    """
    data = as_byte_view(texts)
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    is_boundary[:-2] |= (
        (data[:-1] == ord(" ")) & ~MAY_BEGIN_SPACE[data[1:]] & ~is_boundary[1:-1]
    )
    is_boundary[1:-1] |= _IS_LETTER[data[:-1]] & _IS_PUNCTUATION[data[1:]]
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    return chunks, np.searchsorted(offsets, text_offsets)


def _unflatten_like(lists: pa.ListArray, values: pa.Array) -> pa.ListArray:
    """Split ``values`` into lists with the same lengths as ``lists``."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(pc.list_value_length(lists).to_numpy()).astype(np.int32),
        values,
    )


def _pack_ids(ids: pa.ListArray) -> pa.Array:
    offsets = (4 * lengths_to_offsets(pc.list_value_length(ids).to_numpy())).astype(
        np.int32
    )
    data = ids.flatten().to_numpy().astype("<u4")
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
