"""Logistic regression with non-negative weights over words and their stems (prefixes).

The constraint ensures that padding a toxic text with benign words cannot lower its score.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.kernels.hashing import SpanHasher, word_spans
from starloom.llm.kernels.lattice import in_word
from starloom.llm.kernels.ragged import flat_bytes, list_indices

STEM_BYTES = range(4, 9)

# Regularisation strength for both the L1 and L2 penalties. L1 drives most weights to zero.
_PENALTY = 0.1

_STEPS = 400
_LONGEST_STEP = 0.2
_LEAST_CURVATURE = 1e-3


def extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and their shorter stems, along with the row index of each."""
    data, offsets = flat_bytes(texts)
    starts, ends = word_spans(in_word(data), offsets)
    hasher = SpanHasher(data)
    rows = list_indices(np.searchsorted(starts, offsets))
    terms = [(hasher(starts, ends), rows)]
    for stem_length in STEM_BYTES:
        longer_idx = np.flatnonzero(ends - starts > stem_length)
        starts = starts[longer_idx]
        ends = ends[longer_idx]
        rows = rows[longer_idx]
        terms.append((hasher(starts, starts + stem_length), rows))
    hashes, all_rows = map(np.concatenate, zip(*terms, strict=True))
    return hashes.view(np.int64), all_rows


class TermCounts(NamedTuple):
    """A sparse document-term matrix in COO format.

    Text ``rows[i]`` contains the term at lexicon index ``places[i]`` exactly ``counts[i]`` times.
    """

    rows: np.ndarray
    places: np.ndarray
    counts: np.ndarray

    @classmethod
    def tally(cls, rows: np.ndarray, term_idx: np.ndarray) -> Self:
        """Count the occurrences of each (row, term) pair. The result is sorted by row."""
        packed_keys, counts = np.unique(rows << 32 | term_idx, return_counts=True)
        return cls(packed_keys >> 32, packed_keys & (2**32 - 1), counts)

    @classmethod
    def of(cls, texts: pa.Array, lexicon: np.ndarray) -> Self:
        """Count the ``lexicon`` terms in each text."""
        terms, rows = extract_terms(texts)
        term_idx = pc.index_in(terms, pa.array(lexicon)).fill_null(-1).to_numpy()
        return cls.tally(rows[term_idx >= 0], term_idx[term_idx >= 0])


class TermWeights(NamedTuple):
    """A model whose logit is ``bias`` plus ``weight * (1 + log(count))`` for each ``lexicon`` term in the text."""

    lexicon: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, lexicon: np.ndarray, term_counts: TermCounts, labels: np.ndarray
    ) -> Self:
        """Fit all weights with simultaneous Newton updates, each damped by the number of co-occurring terms."""
        rows = term_counts.rows
        term_idx = term_counts.places
        values = 1 + np.log(term_counts.counts)
        damping = np.bincount(rows, values, len(labels)) + 1
        weights = np.zeros(len(lexicon))
        bias = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1.5))
        for _ in range(_STEPS if len(lexicon) else 0):
            predicted = _logistic(
                bias + np.bincount(rows, weights[term_idx] * values, len(labels))
            )
            errors = predicted - labels
            curvatures = (predicted * (1 - predicted) + _LEAST_CURVATURE) * damping
            gradient = np.bincount(
                term_idx, errors[rows] * values, len(lexicon)
            ) + _PENALTY * (weights + 1)
            steps = gradient / (
                np.bincount(term_idx, curvatures[rows] * values, len(lexicon))
                + _PENALTY
            )
            weights = np.maximum(weights - steps.clip(-_LONGEST_STEP, _LONGEST_STEP), 0)
            bias -= np.clip(
                errors.sum() / curvatures.sum(), -_LONGEST_STEP, _LONGEST_STEP
            )
        return cls(lexicon[weights > 0], weights[weights > 0], float(bias))

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the predicted probability of label 1 for each text."""
        rows, term_idx, counts = TermCounts.of(texts, self.lexicon)
        return _logistic(
            self.bias
            + np.bincount(
                rows, self.weights[term_idx] * (1 + np.log(counts)), len(texts)
            )
        )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
