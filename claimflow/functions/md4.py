"""MD4 hashing (RFC 1320) for transaction ids, since Spark has no built-in MD4 function.

MD4 is used only as a stable identifier and provides no security. The implementation is vectorized:
each step of the algorithm is a single NumPy operation over an entire Arrow batch.
"""

import binascii
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_BYTES = 64
_HEX_DIGITS = 32

# RFC 1320 constants: the initial state and, for each of the three rounds, the round function,
# additive constant, message word order and rotation amounts.
_INITIAL_STATE = (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)
_ROUNDS = (
    (lambda x, y, z: (x & y) | (~x & z), 0, tuple(range(16)), (3, 7, 11, 19)),
    (
        lambda x, y, z: (x & y) | (z & (x | y)),
        0x5A827999,
        (0, 4, 8, 12, 1, 5, 9, 13, 2, 6, 10, 14, 3, 7, 11, 15),
        (3, 5, 9, 13),
    ),
    (
        lambda x, y, z: x ^ y ^ z,
        0x6ED9EBA1,
        (0, 8, 4, 12, 2, 10, 6, 14, 1, 9, 5, 13, 3, 11, 7, 15),
        (3, 9, 11, 15),
    ),
)


def _pad_to_blocks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the strings as padded 16-word blocks, plus each string's first block index and block count."""
    data = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, byte_buffer = data.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        data.offset : data.offset + len(data) + 1
    ]
    lengths = np.diff(offsets)
    block_counts = (lengths + 8) // _BLOCK_BYTES + 1
    block_starts = np.cumsum(block_counts) - block_counts
    byte_starts = block_starts * _BLOCK_BYTES

    padded = np.zeros(block_counts.sum() * _BLOCK_BYTES, np.uint8)
    target_indices = np.arange(offsets[0], offsets[-1]) + np.repeat(
        byte_starts - offsets[:-1], lengths
    )
    padded[target_indices] = np.frombuffer(byte_buffer, np.uint8)[
        offsets[0] : offsets[-1]
    ]
    padded[byte_starts + lengths] = 0x80
    padded.view("<u8")[(block_starts + block_counts) * 8 - 1] = lengths * 8
    return padded.view("<u4").reshape(-1, 16), block_starts, block_counts


def _process_block(state: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the hash state after processing one block. Both arrays have one column per input string."""
    a, b, c, d = state
    for round_fn, constant, word_order, rotations in _ROUNDS:
        for step, word_index in enumerate(word_order):
            mixed = a + round_fn(b, c, d) + words[word_index] + constant
            shift = rotations[step % 4]
            a, b, c, d = d, (mixed << shift) | (mixed >> (32 - shift)), b, c
    return state + np.stack([a, b, c, d])


def md4_hex_batch(texts: pa.Array) -> pa.Array:
    """Return the lowercase hex digest of each string's UTF-8 bytes, preserving nulls."""
    if len(texts) == 0:
        return pa.array([], pa.string())
    blocks, block_starts, block_counts = _pad_to_blocks(texts)
    state = np.repeat(np.array(_INITIAL_STATE, np.uint32)[:, None], len(texts), axis=1)
    active_indices = np.arange(len(texts))
    for block_index in range(block_counts.max()):
        active_indices = active_indices[block_counts[active_indices] > block_index]
        words = np.ascontiguousarray(
            blocks[block_starts[active_indices] + block_index].T
        )
        state[:, active_indices] = _process_block(
            state.take(active_indices, axis=1), words
        )

    hex_bytes = binascii.hexlify(state.T.astype("<u4").tobytes())
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * _HEX_DIGITS
    digests = pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(hex_bytes)
    )
    return pc.if_else(texts.is_valid(), digests, None)


def md4_hex(text: Column) -> Column:
    """Return the 32-character lowercase hex MD4 digest of a string column, preserving nulls."""
    return arrow_udf(md4_hex_batch, StringType())(text)
