"""A log-frequency Bloom filter (Talbot and Osborne, 2007).

Each count is quantised to its bit length, or *level*, and the key is inserted once for every level up to that one.
Lookups probe successive levels until the first miss, so levels are never underestimated and rarely overestimated. All
bits of a probe are in the same 64-bit word, so each probe takes a single memory access.
"""

from math import ceil

import numpy as np
import pyarrow as pa

from starloom.llm.kernels.hashing import combine_hashes

# Gives a false positive rate of about 2% per probe.
BITS_PER_ENTRY = 10
_BITS_PER_PROBE = 5

_MAX_LEVEL = 63


def shard_of(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard index of each key, using range partitioning."""
    return ((keys >> 32) * n_shards >> 32).view(np.int64)


def build_shard(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a filter of 64-bit words, sized to fit the given distinct keys and their positive counts."""
    levels = np.frexp(counts)[1]
    words = np.zeros(ceil(levels.sum() * BITS_PER_ENTRY / 64), np.uint64)
    for level in range(1, levels.max() + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(words, *_probe(keys, level, len(words)))
    return words


def read_levels(
    words: np.ndarray, shard_offsets: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Look up each key's level in the shards concatenated in ``words``, returning 0 for keys that are not found."""
    encoded = pa.array(keys).dictionary_encode()
    unique_keys = encoded.dictionary.to_numpy()
    shards = shard_of(unique_keys, len(shard_offsets) - 1)
    shard_starts = shard_offsets[shards]
    shard_sizes = np.diff(shard_offsets).astype(np.uint64)[shards]
    levels = np.zeros(len(unique_keys), np.int8)
    active = np.flatnonzero(shard_sizes)
    for level in range(1, _MAX_LEVEL + 1):
        word_indices, masks = _probe(unique_keys[active], level, shard_sizes[active])
        active = active[words[shard_starts[active] + word_indices] & masks == masks]
        if not len(active):
            break
        levels[active] = level
    return levels[encoded.indices.to_numpy()]


def expected_counts(levels: np.ndarray) -> np.ndarray:
    """Estimate counts as the geometric mean of each level's minimum and maximum count."""
    max_counts = 2.0 ** np.arange(_MAX_LEVEL + 1) - 1
    return np.sqrt(max_counts * (max_counts + 1) / 2)[levels]


def _probe(
    keys: np.ndarray, level: int, n_words: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = combine_hashes(keys, np.uint64(level))
    masks = np.zeros(len(keys), np.uint64)
    for bit in range(_BITS_PER_PROBE):
        masks |= np.uint64(1) << (hashes >> 6 * bit & 63)
    return ((hashes >> 32) * n_words >> 32).view(np.int64), masks
