"""Vectorised 64-bit hashing of byte strings and words over a block of texts."""

import numpy as np
import pyarrow as pa

from starloom.llm.kernels.ragged import flat_bytes

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))
_POWERS_PER_ROW = 1_024


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on all input bits."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(prefix_hash: np.ndarray, element_hash: np.ndarray) -> np.ndarray:
    """Combine the hash of a sequence prefix with the hash of the next element."""
    return mix64(prefix_hash * GOLDEN_RATIO_64 + element_hash)


class SpanHasher:
    """Hashes any span of ``data`` in constant time, as a difference of polynomial prefix sums."""

    def __init__(self, data: np.ndarray):
        self._sums = _powers(GOLDEN_RATIO_64, len(data) + 1)
        self._sums[1:] *= data + np.uint16(1)
        np.cumsum(self._sums, out=self._sums)
        self._scales = _powers(_INVERSE, len(data) + 1)

    def __call__(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._scales[starts])


def word_spans(
    in_word: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of ``in_word`` bytes. Runs never cross text boundaries."""
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def word_counts(texts: pa.Array) -> pa.Array:
    """Count the words in each text, splitting on ASCII whitespace."""
    data, offsets = flat_bytes(texts)
    starts, _ = word_spans(_is_non_whitespace(data), offsets)
    return pa.array(np.diff(np.searchsorted(starts, offsets)))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and each text's offsets into it."""
    data, offsets = flat_bytes(texts)
    starts, ends = word_spans(_is_non_whitespace(data), offsets)
    return SpanHasher(data)(starts, ends), np.searchsorted(starts, offsets)


def _powers(base: np.uint64, count: int) -> np.ndarray:
    """Compute the first ``count`` powers of ``base`` as the outer product of two small power tables."""
    low_powers = base ** np.arange(_POWERS_PER_ROW + 1, dtype=np.uint64)
    high_powers = low_powers[-1] ** np.arange(
        count // _POWERS_PER_ROW + 1, dtype=np.uint64
    )
    return np.outer(high_powers, low_powers[:-1]).ravel()[:count]


def _is_non_whitespace(data: np.ndarray) -> np.ndarray:
    return (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
