"""Token alignment between a byte-level BPE (tokenizer A) and a SentencePiece BPE (tokenizer B).

Both tokenizers encode the text with one leading space. Tokens are split into groups at the byte offsets where
both have a token boundary, and every A token in a group is linked to every B token in that group.

Neither tokenizer produces tokens that cross the space before a word. Texts are therefore split into chunks
at those spaces, and each task aligns each distinct chunk once.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from claimflow.llm.batches import as_byte_view, lengths_to_offsets, ragged_range
from claimflow.llm.bpe import MAY_BEGIN_SPACE, Codec, Vocabulary
from claimflow.sources.folders import read_bytes

# A pair of token ids is packed into one integer, with the A id shifted left by this many bits.
ID_BITS = 20
COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_SPACE_MARK = "▁"
_CHUNKS_PER_CALL = 4096
_CHUNK_CACHE_SIZE = 400_000


@dataclass(frozen=True)
class TokenizerPair:
    """A byte-level vocabulary and a serialized SentencePiece model that adds its own leading space."""

    byte_level: Vocabulary
    piece_model: bytes

    @classmethod
    def read(
        cls, spark: SparkSession, byte_level_path: str, piece_model_path: str
    ) -> "TokenizerPair":
        return cls(
            Vocabulary.read(spark, byte_level_path), read_bytes(spark, piece_model_path)
        )


@dataclass(frozen=True)
class AlignmentLinks:
    """Linked token pairs for a batch of texts. A pair can repeat within a text; its ``occurrences`` are additive."""

    per_text: np.ndarray
    pairs: np.ndarray
    occurrences: np.ndarray


class Aligner:
    """Per-task token aligner that holds both tokenizers and a cache of aligned chunks."""

    def __init__(self, byte_level_definition: str, piece_model: bytes) -> None:
        self._a = Codec(byte_level_definition)
        self._b = SentencePieceProcessor(model_proto=piece_model)
        self._token_bytes = self._a.token_bytes, _piece_bytes(self._b)
        if max(map(len, self._token_bytes)) > 1 << ID_BITS:
            raise ValueError(f"a vocabulary may have at most {1 << ID_BITS} ids")
        self._met = self._line_up(pa.array([], pa.binary()))

    def align(
        self, texts: pa.Array
    ) -> tuple[dict[str, np.ndarray | pa.Array], AlignmentLinks]:
        """Return the :data:`COUNT_COLUMNS` and ``groups`` for each text, and the links for the whole batch.

        A text has no tokens if it is empty or does not round-trip through both tokenizers.
        """
        chunks, offsets = _split_into_chunks(texts)
        cache_rows = self._places(chunks)
        sizes = np.diff(offsets)
        n_failed = np.diff(
            lengths_to_offsets(self._met["n_a"].to_numpy()[cache_rows] == 0)[offsets]
        )
        if n_failed.any():
            cache_rows, offsets = cache_rows[
                np.repeat(n_failed == 0, sizes)
            ], lengths_to_offsets(sizes * (n_failed == 0))
        columns = {
            name: np.diff(
                lengths_to_offsets(self._met[name].to_numpy()[cache_rows])[offsets]
            )
            for name in COUNT_COLUMNS
        }
        columns["groups"] = _join_segments(
            self._met["groups"].take(cache_rows), offsets, ";"
        )

        pair_offsets = self._met["pairs"].offsets.to_numpy()
        lengths = np.diff(pair_offsets)[cache_rows]
        pair_indices = ragged_range(pair_offsets[cache_rows], lengths)
        pairs, occurrences = (
            self._met[name].values.to_numpy()[pair_indices]
            for name in ("pairs", "occurrences")
        )
        return columns, AlignmentLinks(
            np.diff(lengths_to_offsets(lengths)[offsets]), pairs, occurrences
        )

    def _places(self, chunks: pa.Array) -> np.ndarray:
        """Return the cache row index of each chunk, aligning and caching any misses."""
        encoded = chunks.dictionary_encode()
        if len(self._met) > _CHUNK_CACHE_SIZE:
            # Frequent chunks tend to be cached early, so evict the newer half.
            self._met = self._met[: _CHUNK_CACHE_SIZE // 2]
        dict_indices = (
            pc.index_in(self._met["chunk"], encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_rows = np.full(len(encoded.dictionary), -1, np.int32)
        cache_rows[dict_indices[dict_indices >= 0]] = np.flatnonzero(dict_indices >= 0)
        misses = encoded.dictionary.filter(cache_rows < 0)
        cache_rows[cache_rows < 0] = len(self._met) + np.arange(len(misses))
        batches = (
            misses[start : start + _CHUNKS_PER_CALL]
            for start in range(0, len(misses), _CHUNKS_PER_CALL)
        )
        self._met = pa.concat_batches([self._met, *map(self._line_up, batches)])
        pa.default_memory_pool().release_unused()
        return cache_rows[encoded.indices.to_numpy()]

    def _line_up(self, chunks: pa.Array) -> pa.RecordBatch:
        """Align each chunk and return its counts, groups and links."""
        encodings = self._encode(chunks)
        token_ids = [encoding.flatten().to_numpy() for encoding in encodings]
        token_ends = [
            np.cumsum(pc.binary_length(vocab.take(ids)))
            for vocab, ids in zip(self._token_bytes, token_ids)
        ]
        _, *last_tokens = np.intersect1d(
            *token_ends, assume_unique=True, return_indices=True
        )
        a_offsets, b_offsets = group_offsets = [
            np.r_[0, last + 1] for last in last_tokens
        ]
        a_sizes, b_sizes = (
            pc.list_value_length(encoding).to_numpy() for encoding in encodings
        )
        first_groups = np.searchsorted(a_offsets, lengths_to_offsets(a_sizes))

        id_strings = (
            _join_segments(pa.array(ids).cast(pa.string()), offsets, ",")
            for ids, offsets in zip(token_ids, group_offsets)
        )
        pairs, occurrences, pair_offsets = _links(token_ids, group_offsets)
        chunk_pair_offsets = pair_offsets[first_groups].astype(np.int32)
        return pa.record_batch(
            {
                "chunk": chunks,
                "n_a": a_sizes,
                "n_b": b_sizes,
                "n_groups": np.diff(first_groups).astype(np.int32),
                "n_links": np.diff(
                    lengths_to_offsets(np.diff(a_offsets) * np.diff(b_offsets))[
                        first_groups
                    ]
                ),
                "groups": _join_segments(
                    pc.binary_join_element_wise(*id_strings, "|"), first_groups, ";"
                ),
                "pairs": pa.ListArray.from_arrays(chunk_pair_offsets, pairs),
                "occurrences": pa.ListArray.from_arrays(
                    chunk_pair_offsets, occurrences
                ),
            }
        )

    def _encode(self, chunks: pa.Array) -> list[pa.ListArray]:
        """Encode each chunk with both tokenizers. Both id lists are empty if either fails to round-trip."""
        unprefixed = [
            chunk[1:].decode(errors="replace")
            for chunk in chunks.to_numpy(zero_copy_only=False)
        ]
        a_ids = self._a.encode_each(chunks)
        encodings = a_ids, pa.array(
            self._b.encode(unprefixed, num_threads=1) if unprefixed else [], a_ids.type
        )
        round_trips = [
            pc.equal(
                _join_segments(
                    vocab.take(encoding.values), encoding.offsets.to_numpy(), b""
                ),
                chunks,
            )
            for vocab, encoding in zip(self._token_bytes, encodings)
        ]
        return [
            pc.if_else(pc.and_(*round_trips), encoding, pa.scalar([], encoding.type))
            for encoding in encodings
        ]


def _links(
    token_ids: list[np.ndarray], group_offsets: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each group's distinct token pairs, their link counts, and each group's offset into the pairs.

    A long run of one letter can form a single group, so repeated tokens are counted instead of paired individually.
    """
    token_counts = []
    for ids, offsets in zip(token_ids, group_offsets):
        groups = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        keys, counts = np.unique(groups << ID_BITS | ids, return_counts=True)
        token_counts.append((keys >> ID_BITS, keys & (1 << ID_BITS) - 1, counts))
    (a_groups, a_ids, a_counts), (b_groups, b_ids, b_counts) = token_counts
    b_sizes = np.bincount(b_groups)
    a_indices = np.repeat(np.arange(len(a_ids)), b_sizes[a_groups])
    b_indices = ragged_range(lengths_to_offsets(b_sizes)[a_groups], b_sizes[a_groups])
    pair_offsets = lengths_to_offsets(np.bincount(a_groups) * b_sizes)
    return (
        a_ids[a_indices] << ID_BITS | b_ids[b_indices],
        a_counts[a_indices] * b_counts[b_indices],
        pair_offsets,
    )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Prepend a space to each text and split before every single space that precedes a word.

    Returns the chunks and each text's offset into them.
    """
    prefixed = pc.binary_replace_slice(texts, 0, 0, b" ")
    data = as_byte_view(prefixed)
    text_offsets = lengths_to_offsets(pc.binary_length(prefixed).to_numpy())
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        spaces[(data[spaces - 1] != ord(" ")) & ~MAY_BEGIN_SPACE[data[spaces + 1]]]
    ] = True
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    return chunks, np.searchsorted(offsets, text_offsets)


def _piece_bytes(model: SentencePieceProcessor) -> pa.Array:
    """Return the bytes for each piece id. A byte-fallback piece such as ``<0x0A>`` maps to that single byte."""
    pieces = [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(piece_id)
            else piece.replace(_SPACE_MARK, " ").encode()
        )
        for piece_id, piece in enumerate(
            model.id_to_piece(list(range(model.vocab_size())))
        )
    ]
    if any(b" " in piece.lstrip(b" ") for piece in pieces):
        raise ValueError("the SentencePiece model has pieces that reach across words")
    return pa.array(pieces, pa.binary())


def _join_segments(
    values: pa.Array, offsets: np.ndarray, separator: str | bytes
) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets.astype(np.int32), values), separator
    )
