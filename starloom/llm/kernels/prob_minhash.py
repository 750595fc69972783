"""Weighted shingling, ProbMinHash signatures (Ertl, 2020) and exact probability Jaccard similarity."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.kernels.hashing import (
    GOLDEN_RATIO_64,
    combine_hashes,
    mix64,
    word_hashes,
)
from starloom.llm.kernels.ragged import changes, offsets_of, list_indices, concat_ranges

_MAX_ARRIVALS_PER_BATCH = 64
_SHINGLES_PER_BATCH = 2_048

# Floating-point tolerances for the exact similarity and for its float32 upper bound.
_ROUNDING, _BOUND_ROUNDING = 1e-9, 1e-3


class ShingleBags(NamedTuple):
    """The distinct ``shingles`` of each text in ascending order, with ``weights`` that sum to 1 per text."""

    shingles: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def similarity(self, left_idx: int, right_idx: int) -> float:
        """Return the probability Jaccard similarity of two texts.

        This is the sum over shared shingles ``i`` of ``1 / sum(max(x[j] / x[i], y[j] / y[i]) for all j)``.
        """
        left, right = (
            slice(*self.offsets[idx : idx + 2]) for idx in (left_idx, right_idx)
        )
        positions = np.searchsorted(self.shingles[right][:-1], self.shingles[left])
        is_shared = self.shingles[right][positions] == self.shingles[left]
        x = self.weights[left][is_shared]
        y = self.weights[right][positions[is_shared]]

        # After sorting by y / x, the maximum is the x term for j <= i and the y term for j > i.
        order = np.argsort(y / x)
        x, y = x[order], y[order]
        return float(
            np.sum(1 / ((1 - x.sum() + np.cumsum(x)) / x + (1 - np.cumsum(y)) / y))
        )

    def are_similar(self, left_idx: int, right_idx: int, threshold: float) -> bool:
        """Return whether the similarity of two texts is at least ``threshold``."""
        return self.similarity(left_idx, right_idx) >= threshold - _ROUNDING


def build_shingle_bags(texts: pa.Array, width: int) -> ShingleBags:
    """Hash lowercased ``width``-word n-grams and weight them by ``1 + log(count)``, normalised per text.

    Texts with fewer than ``width`` words, including empty texts, are padded to produce a single shingle.
    """
    words, word_offsets = word_hashes(pc.utf8_lower(texts))
    n_words = np.diff(word_offsets)
    padded = np.insert(
        words, np.repeat(word_offsets[1:], np.maximum(width - n_words, 0)), 0
    )
    n_ngrams = len(padded) - width + 1
    ngrams = np.zeros(n_ngrams, np.uint64)
    for shift in range(width):
        ngrams = combine_hashes(ngrams, padded[shift : shift + n_ngrams])

    n_padded = np.maximum(n_words, width)
    shingles = ngrams[concat_ranges(offsets_of(n_padded)[:-1], n_padded - width + 1)]
    offsets = offsets_of(n_padded - width + 1)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_run_start = changes(shingles)
    is_run_start[offsets[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    weights = 1 + np.log(np.diff(run_starts, append=len(shingles)))
    offsets = np.searchsorted(run_starts, offsets)
    totals = np.add.reduceat(weights, offsets[:-1])
    return ShingleBags(
        shingles[run_starts], weights / np.repeat(totals, np.diff(offsets)), offsets
    )


def compute_signatures(bags: ShingleBags, n_slots: int) -> np.ndarray:
    """Return a ProbMinHash signature of ``n_slots`` shingle hashes for each text.

    Two signatures collide in a slot with probability equal to the texts' probability Jaccard similarity.

    Each shingle is a Poisson process seeded by its hash, with its weight as the rate. Arrivals are assigned to random
    slots, and each slot keeps the earliest. Sampling stops for a shingle once its arrival time reaches the maximum
    over its text's slots, usually after the first arrival.
    """
    n_texts = len(bags.offsets) - 1
    min_times = np.full(n_texts * n_slots, np.inf)
    signatures = np.zeros(n_texts * n_slots, np.uint64)
    shingles = bags.shingles
    rates = bags.weights
    text_idx = list_indices(bags.offsets)
    last_times, n_drawn = np.zeros(len(shingles)), 0
    while len(shingles):
        n_arrivals = min(1 + n_drawn // 2, _MAX_ARRIVALS_PER_BATCH)
        draws = mix64(
            shingles
            + np.arange(n_drawn, n_drawn + n_arrivals, dtype=np.uint64)[:, None]
            * GOLDEN_RATIO_64
        )
        times = (
            last_times
            - np.cumsum(np.log(((draws >> 24).view(np.int64) + 0.5) / 2**40), axis=0)
            / rates
        )
        slot_idx = text_idx * n_slots + ((draws & (2**24 - 1)) * n_slots >> 24).view(
            np.int64
        )
        np.minimum.at(min_times, slot_idx.ravel(), times.ravel())
        min_idx = np.nonzero(min_times[slot_idx] == times)
        signatures[slot_idx[min_idx]] = shingles[min_idx[1]]

        active = np.flatnonzero(
            times[-1] < min_times.reshape(n_texts, n_slots).max(axis=1)[text_idx]
        )
        shingles = shingles[active]
        rates = rates[active]
        text_idx = text_idx[active]
        last_times = times[-1, active]
        n_drawn += n_arrivals
    return signatures.reshape(n_texts, n_slots)


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH bucket key per text and band."""
    bands = signatures.reshape(len(signatures), n_bands, -1)
    keys = np.arange(n_bands, dtype=np.uint64)
    for slot in range(bands.shape[2]):
        keys = combine_hashes(keys, bands[:, :, slot])
    return keys.view(np.int64)


def find_spanning_edges(
    bags: ShingleBags, components: np.ndarray, threshold: float
) -> list[tuple[int, int]]:
    """Return the edges of a spanning forest that connects ``components`` containing similar texts.

    If two texts have fractions ``a`` and ``b`` of their weight on shared shingles, their similarity is at most
    ``1 / (1 / a + 1 / b - 1)``. Only pairs that pass this bound and are not yet connected are compared exactly.
    """
    overlap = _shared_weight(bags)
    overlap_product = overlap * overlap.T
    is_candidate = overlap_product > (threshold - _BOUND_ROUNDING) * (
        overlap + overlap.T - overlap_product
    )
    components, edges = components.copy(), []
    for i in range(len(components)):
        for j in np.flatnonzero(
            is_candidate[i, :i] & (components[:i] != components[i])
        ):
            if components[i] != components[j] and bags.are_similar(i, j, threshold):
                low, high = sorted(components[[i, j]].tolist())
                edges.append((high, low))
                components[components == high] = low
    return edges


def _shared_weight(bags: ShingleBags) -> np.ndarray:
    """Return a matrix whose off-diagonal entry ``[i, j]`` is text ``i``'s weight on shingles shared with text ``j``."""
    order = np.argsort(bags.shingles)
    is_run_start = changes(bags.shingles[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    shared_idx = order[is_shared]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    text_idx = list_indices(bags.offsets)[shared_idx]
    weights = bags.weights[shared_idx]

    n_texts = len(bags.offsets) - 1
    overlap = np.zeros((n_texts, n_texts), np.float32)
    for batch in np.split(
        np.arange(len(columns)), np.flatnonzero(changes(columns // _SHINGLES_PER_BATCH))
    )[1:]:
        block_columns = columns[batch] % _SHINGLES_PER_BATCH
        block = np.zeros((n_texts, block_columns[-1] + 1), np.float32)
        block[text_idx[batch], block_columns] = weights[batch]
        overlap += block @ np.sign(block).T
    return overlap
