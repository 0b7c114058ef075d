"""Pre-aggregate rows of ids and counters and compress them into one block per shard before the shuffle.

Shuffling n-gram rows individually would move several times as much data as the corpus itself.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

BLOCK_SCHEMA = "shard long, layout string, block binary"
_SCHEMA = pa.schema({"shard": pa.int64(), "layout": pa.string(), "block": pa.binary()})

Columns = dict[str, np.ndarray]


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that can hold them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def group_by_shard(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each non-empty shard with its row indices in ascending order."""
    order = np.argsort(downcast_unsigned(shards), kind="stable")
    sizes = np.bincount(shards)
    for shard, end in zip(
        np.flatnonzero(sizes).tolist(), np.cumsum(sizes[sizes > 0]).tolist()
    ):
        yield shard, order[end - sizes[shard] : end]


def argsort_by_keys(primary: np.ndarray, secondary: np.ndarray) -> np.ndarray:
    """Return the indices that sort rows by two unsigned keys.

    Each key is packed into 64 bits with the row index in the low bits, so high key bits that do not fit are
    ignored. Two direct sorts of the packed values are much faster than one indirect sort.
    """
    index_bits = len(primary).bit_length()
    row_indices = np.arange(len(primary), dtype=np.uint64)

    def stable_argsort(keys: np.ndarray) -> np.ndarray:
        packed = keys << index_bits
        packed |= row_indices
        packed.sort()
        packed &= (1 << index_bits) - 1
        return packed.view(np.int64)

    order = stable_argsort(secondary)
    return order.take(stable_argsort(primary.take(order)))


def sum_runs(
    keys: np.ndarray, counters: Columns, order: np.ndarray
) -> tuple[np.ndarray, np.ndarray, Columns]:
    """Return the key, a representative row index and the summed counters for each run of equal keys in ``order``."""
    keys = keys.take(order)
    run_ends = np.flatnonzero(np.r_[keys[1:] != keys[:-1], True][: len(keys)])
    sums = {
        name: np.diff(
            np.cumsum(downcast_unsigned(values).take(order), dtype=np.int64).take(
                run_ends
            ),
            prepend=0,
        )
        for name, values in counters.items()
    }
    return keys.take(run_ends), order.take(run_ends), sums


def pack_blocks(columns: Columns, shards: np.ndarray) -> pa.RecordBatch:
    """Compress rows into one :data:`BLOCK_SCHEMA` record per shard.

    The first column is delta-encoded, so it should be sorted. Each byte plane of each column is compressed
    separately because high and low bytes have very different distributions.
    """
    columns = {name: downcast_unsigned(values) for name, values in columns.items()}
    layout = " ".join(f"{name}:{values.itemsize}" for name, values in columns.items())
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = []
    for shard, indices in group_by_shard(shards):
        first, *others = (values.take(indices) for values in columns.values())
        first[1:] -= first[:-1].copy()
        planes = [
            plane
            for values in (first, *others)
            for plane in values.view(np.uint8).reshape(len(indices), -1).T
        ]
        stream = compressor.compressobj(size=len(planes) * len(indices))
        compressed_planes = [
            stream.compress(plane.copy())
            + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for plane in planes
        ]
        blocks.append(
            {
                "shard": shard,
                "layout": layout,
                "block": b"".join([*compressed_planes, stream.flush()]),
            }
        )
    return pa.RecordBatch.from_pylist(blocks, _SCHEMA)


def unpack_blocks(blocks: pa.Table, required_cols: list[str]) -> Columns:
    """Decompress blocks into all stored columns plus ``required_cols``, zero-filling any that a block lacks."""
    decompressor = zstandard.ZstdDecompressor()
    parts = []
    for layout, block in zip(
        blocks["layout"].drop_null().to_pylist(),
        blocks["block"].drop_null().to_pylist(),
    ):
        widths = {
            name: int(width)
            for name, width in (field.split(":") for field in layout.split())
        }
        planes = np.frombuffer(decompressor.decompress(block), np.uint8).reshape(
            sum(widths.values()), -1
        )
        part = {}
        for name, width in widths.items():
            values = np.column_stack(list(planes[:width])).view(f"u{width}").ravel()
            planes = planes[width:]
            part[name] = values if part else np.cumsum(values, dtype=values.dtype)
        parts.append((planes.shape[1], part))

    def concat_column(name: str) -> np.ndarray:
        return np.concatenate(
            [
                np.zeros(0, np.uint8),
                *(part.get(name, np.zeros(n_rows, np.uint8)) for n_rows, part in parts),
            ]
        )

    return {
        name: concat_column(name)
        for name in {*required_cols, *(name for _, part in parts for name in part)}
    }
