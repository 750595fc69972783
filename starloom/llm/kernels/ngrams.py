"""Hash word n-grams to 64-bit keys and compute interpolated probabilities from their counts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.kernels.hashing import combine_hashes, mix64, word_hashes
from starloom.llm.kernels.ragged import list_indices

_BEGIN, _END = mix64(np.array([1, 2], np.uint64))

# For a context seen c times, the lower-order estimate is weighted as 10 * c ** 0.75 observations. The number of
# distinct continuations grows at a similar rate, so this approximates Witten-Bell smoothing without a second filter.
_BACKOFF_SCALE, _BACKOFF_POWER = 10.0, 0.75


class AdditiveSmoothing(NamedTuple):
    """A unigram model that adds ``pseudo_count`` to each of ``n_types`` known words and one unknown token."""

    n_tokens: int
    n_types: int
    pseudo_count: float

    def probability(self, count):
        """Return the smoothed probability of a word seen ``count`` times. Accepts a scalar, array or column."""
        return (count + self.pseudo_count) / (
            self.n_tokens + self.pseudo_count * (self.n_types + 1)
        )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words, with ASCII letters lowercased, and the index of each word's source text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(word_lists.values, "")
    return (
        word_lists.values.filter(is_word),
        pc.list_parent_indices(word_lists).filter(is_word).to_numpy(),
    )


def ngram_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram key matrix and each text's token offsets.

    Entry ``[k, i]`` is the key of the ``k + 1`` tokens ending at position ``i``. Each text consists of a begin token,
    its words and an end token. N-grams never extend back past the begin token.
    """
    hashes, word_offsets = word_hashes(pc.ascii_lower(texts))
    offsets = word_offsets + 2 * np.arange(len(word_offsets))
    keys = np.full((order, offsets[-1]), _BEGIN)
    keys[0, np.arange(len(hashes)) + 2 * list_indices(word_offsets) + 1] = hashes
    keys[0, offsets[1:] - 1] = _END
    for row in range(1, order):
        keys[row, 1:] = combine_hashes(keys[row - 1, :-1], keys[0, 1:])
        keys[row, offsets[:-1]] = _BEGIN
    return keys, offsets


def count_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys of all orders and their counts. The begin token is counted once per text."""
    keys, _ = ngram_keys(texts, order)
    unique_keys, counts = np.unique(keys, return_counts=True)
    counts[np.searchsorted(unique_keys, _BEGIN)] = len(texts)
    return unique_keys, counts.astype(np.int32)


def log_probabilities(
    counts: np.ndarray, offsets: np.ndarray, unigrams: AdditiveSmoothing
) -> np.ndarray:
    """Compute each text's log10 probability. ``counts`` has the same layout as the keys from :func:`ngram_keys`."""
    ngram_counts = counts[0]
    probabilities = unigrams.probability(ngram_counts)
    for raw_counts in counts[1:]:
        context_counts = np.roll(ngram_counts, 1)
        # An n-gram cannot be more frequent than its prefix or suffix. This cap fixes many Bloom filter overestimates.
        ngram_counts = np.minimum(raw_counts, np.minimum(context_counts, ngram_counts))
        backoff_weights = (
            _BACKOFF_SCALE * np.maximum(context_counts, 1) ** _BACKOFF_POWER
        )
        probabilities = (ngram_counts + backoff_weights * probabilities) / (
            context_counts + backoff_weights
        )
    probabilities[offsets[:-1]] = 1
    return np.add.reduceat(np.log10(np.minimum(probabilities, 1)), offsets[:-1])
