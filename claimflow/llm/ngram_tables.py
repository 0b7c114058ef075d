"""Storage format for n-gram models: shards of sorted hash arrays that workers memory-map.

Words are keyed by a 64-bit hash, and n-grams by their shard id plus 44 more hash bits. Each n-gram
takes about six bytes: its leading hash bits are implied by its bucket, and its counters are
dictionary-encoded per shard.
"""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import xxhash

from claimflow.llm.batches import lengths_to_offsets
from claimflow.llm.count_blocks import Columns, group_by_shard, downcast_unsigned
from claimflow.llm.stores import mmap_arrays, write_arrays

# Counters stored per n-gram: its own count, then its statistics as a context (the total count of the
# words that follow it, and how many of those have a count of 1, 2 and 3+).
COUNTERS = ("count", "total", "once", "twice", "often")
START_ID, UNKNOWN_ID, _FIRST_WORD_ID = 0, 1, 2
MAX_SHARDS = 1 << 20
_KEY_BITS = 44
_KEYS_PER_BUCKET = 16
# Sized so that a batch stays in the CPU cache during hash mixing.
_HASHES_PER_BATCH = 1 << 14
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def compute_addresses(word_ids: Sequence[np.ndarray], n_shards: int) -> np.ndarray:
    """Hash n-grams, given as columns of word ids, to 64-bit addresses that sort by shard and then by hash."""
    if len(word_ids[0]) > _HASHES_PER_BATCH:
        batches = (
            slice(start, start + _HASHES_PER_BATCH)
            for start in range(0, len(word_ids[0]), _HASHES_PER_BATCH)
        )
        return np.concatenate(
            [
                compute_addresses([ids[batch] for ids in word_ids], n_shards)
                for batch in batches
            ]
        )
    hashes = np.zeros(len(word_ids[0]), np.uint64)
    for ids in [*word_ids, np.int64(1)]:
        hashes += ids.astype(np.uint64)
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    shard_ids = (hashes & MAX_SHARDS - 1) * n_shards >> 64 - _KEY_BITS
    return shard_ids << _KEY_BITS | hashes >> 64 - _KEY_BITS


def get_shard_ids(addresses: np.ndarray) -> np.ndarray:
    return (addresses >> _KEY_BITS).view(np.int64)


def get_subshard_ids(addresses: np.ndarray, n_subshards: int) -> np.ndarray:
    """Assign each address to one of ``n_subshards`` equal, consecutive hash ranges within its shard."""
    return ((addresses & (1 << _KEY_BITS) - 1) * n_subshards >> _KEY_BITS).view(
        np.int64
    )


def shard_uri(folder: str, order: int, shard: int) -> str:
    """Return the URI of a shard file for the given n-gram order; order 0 is the vocabulary."""
    return f"{folder}/order-{order}/shard-{shard:07d}.arrow"


class WordTable:
    """Lookup table of training word ids and counts. Frequent words get small ids, which compress well."""

    def __init__(self, folder: str, n_shards: int) -> None:
        self.shards = [
            mmap_arrays(shard_uri(folder, 0, shard)) for shard in range(n_shards)
        ]

    @staticmethod
    def write_shard(
        folder: str, shard: int, n_shards: int, hashes: np.ndarray, counts: np.ndarray
    ) -> None:
        ids = (
            np.argsort(np.argsort(-counts, kind="stable")) * n_shards
            + shard
            + _FIRST_WORD_ID
        )
        write_arrays(
            shard_uri(folder, 0, shard),
            hashes=hashes,
            counts=downcast_unsigned(counts),
            ids=downcast_unsigned(ids),
        )

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ids = np.full(len(hashes), UNKNOWN_ID)
        counts = np.zeros(len(hashes), np.int64)
        shard_ids = (hashes % np.uint64(len(self.shards))).astype(np.int64)
        for shard, rows in group_by_shard(shard_ids):
            arrays = self.shards[shard]
            if len(arrays["hashes"]):
                positions = np.searchsorted(arrays["hashes"], hashes[rows]).clip(
                    max=len(arrays["hashes"]) - 1
                )
                found = arrays["hashes"][positions] == hashes[rows]
                ids[rows[found]], counts[rows[found]] = (
                    arrays["ids"][positions[found]],
                    arrays["counts"][positions[found]],
                )
        return ids, counts


class NgramTable:
    """Lookup table of n-gram counters for one order. Shards are memory-mapped lazily."""

    def __init__(self, folder: str, order: int, n_shards: int) -> None:
        self.folder = folder
        self.order = order
        self.shards = n_shards
        self._mapped: dict[int, dict[str, np.ndarray]] = {}

    def write_shard(
        self, shard: int, subshards: Iterable[tuple[np.ndarray, Columns]]
    ) -> None:
        """Write subshards of distinct, ascending addresses and their counters to one file. The write is idempotent."""
        addresses, codes, dictionaries = zip(
            *(
                (addrs, *_dictionary_encode_counters(counters, len(addrs)))
                for addrs, counters in subshards
            )
        )
        ends = np.cumsum([len(dictionary) for dictionary in dictionaries])
        merged_codes, merged_dictionary = _dictionary_encode_counters(
            dict(zip(COUNTERS, np.concatenate(dictionaries).T)), ends[-1]
        )
        code_maps = np.split(merged_codes, ends)
        addresses, codes = np.concatenate(addresses), np.concatenate(
            [code_map[local_codes] for code_map, local_codes in zip(code_maps, codes)]
        )
        n_buckets = 1 << max(
            (len(addresses) // _KEYS_PER_BUCKET).bit_length(), _KEY_BITS - 32
        )
        write_arrays(
            shard_uri(self.folder, self.order, shard),
            buckets=downcast_unsigned(
                lengths_to_offsets(
                    np.bincount(self._bucket(addresses, n_buckets), minlength=n_buckets)
                )
            ),
            keys=addresses.astype(np.uint32),
            codes=downcast_unsigned(codes),
            counters=merged_dictionary.ravel(),
        )

    def look_up(self, word_ids: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return rows of :data:`COUNTERS` and each n-gram's row index. Unseen n-grams map to a row of zeros."""
        addresses = compute_addresses(word_ids, self.shards)
        codes = np.zeros(len(addresses), np.int32)
        counters = [np.zeros(len(COUNTERS))]
        code_offset = 1
        for shard, rows in group_by_shard(get_shard_ids(addresses)):
            arrays = self._shard(shard)
            if len(arrays["keys"]):
                positions, found = self._search(arrays, addresses.take(rows))
                codes[rows] = (
                    arrays["codes"].take(positions, mode="clip").astype(np.int32)
                    + code_offset
                ) * found
                counters.append(arrays["counters"])
                code_offset += len(arrays["counters"]) // len(COUNTERS)
        return np.concatenate(counters).reshape(-1, len(COUNTERS)), codes

    def tally(self, shard: int) -> np.ndarray:
        """Return the number of n-grams in a shard with a count of 1, 2, 3, 4 and 5+, then the total count."""
        arrays = self._shard(shard)
        counts = arrays["counters"][:: len(COUNTERS)]
        ngrams_per_code = np.bincount(arrays["codes"], minlength=len(counts))
        return np.append(
            np.bincount(np.minimum(counts, 5), ngrams_per_code, 6)[1:],
            counts @ ngrams_per_code,
        )

    def _shard(self, shard: int) -> dict[str, np.ndarray]:
        if shard not in self._mapped:
            self._mapped[shard] = mmap_arrays(shard_uri(self.folder, self.order, shard))
        return self._mapped[shard]

    def _search(
        self, arrays: dict[str, np.ndarray], addresses: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized binary search of each address's bucket for the last key at or below the lookup key."""
        bucket = self._bucket(addresses, len(arrays["buckets"]) - 1)
        lookup_keys = addresses.astype(np.uint32)
        positions, ends = (
            arrays["buckets"].take(idx).astype(np.int64) for idx in (bucket, bucket + 1)
        )
        for bit in reversed(range(int((ends - positions).max()).bit_length())):
            probe = positions + (1 << bit)
            positions += (
                (probe < ends)
                & (arrays["keys"].take(probe, mode="clip") <= lookup_keys)
            ) * (1 << bit)
        return positions, (positions < ends) & (
            arrays["keys"].take(positions, mode="clip") == lookup_keys
        )

    @staticmethod
    def _bucket(addresses: np.ndarray, n_buckets: int) -> np.ndarray:
        return (addresses >> _KEY_BITS + 1 - n_buckets.bit_length()).view(
            np.int64
        ) & n_buckets - 1


def _dictionary_encode_counters(
    counters: Columns, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode rows of :data:`COUNTERS`, returning each row's code and the distinct rows."""
    codes = np.zeros(n_rows, np.int64)
    for values in (counters[name] for name in COUNTERS if name in counters):
        radix = int(values.max(initial=0)) + 1
        if (int(codes.max(initial=0)) + 1) * radix >= 1 << 63:
            codes = _factorize(codes)
        codes *= radix
        codes += values
    codes = _factorize(codes)
    representative_idx = np.zeros(codes.max(initial=-1) + 1, np.int64)
    representative_idx[codes] = np.arange(n_rows)
    dictionary = np.zeros((len(representative_idx), len(COUNTERS)), np.int64)
    for name, values in counters.items():
        dictionary[:, COUNTERS.index(name)] = values[representative_idx]
    return downcast_unsigned(codes), dictionary


def _factorize(codes: np.ndarray) -> np.ndarray:
    return pa.array(codes).dictionary_encode().indices.to_numpy().astype(np.int64)
