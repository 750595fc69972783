"""Split texts into runs of sliding windows, so that identical windows always fall in runs with the same anchor.

A window's anchor is the minimum hash of its fixed-length substrings (winnowing; Schleimer et al., 2003).
It depends only on the window's bytes and is typically shared by dozens of consecutive windows.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starloom.llm.kernels.hashing import SpanHasher
from starloom.llm.kernels.ragged import changes, flat_bytes, offsets_of, concat_ranges

_POSITION_MASK = np.uint64(2**32 - 1)


class WindowRuns(NamedTuple):
    """Runs of ``n_windows`` consecutive windows, each beginning at ``start`` in text ``row``.

    ``is_echo`` flags runs that repeat the immediately preceding bytes.
    """

    row: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    is_echo: np.ndarray


def find_window_runs(
    texts: pa.Array, window_bytes: int, anchor_bytes: int
) -> WindowRuns:
    """Return runs that cover each window exactly once. Every text must be at least ``window_bytes`` long."""
    data, offsets = flat_bytes(texts)
    hashes = SpanHasher(data)(
        slice(0, len(data) + 1 - anchor_bytes), slice(anchor_bytes, None)
    )
    candidates = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    window_starts = concat_ranges(offsets[:-1], np.diff(offsets) - window_bytes + 1)
    window_minima = _sliding_minimum(candidates, window_bytes - anchor_bytes + 1)[
        window_starts
    ]

    run_offsets = np.flatnonzero(changes(window_minima))
    starts = window_starts[run_offsets]
    lengths = np.diff(run_offsets, append=len(window_starts))
    rows = np.searchsorted(offsets, starts, "right") - 1
    anchors = hashes[window_minima[run_offsets] & _POSITION_MASK].view(np.int64)

    # Periodic text like "-=-=-=" would start a new run every few bytes, so merge the repeats into a single run.
    is_repeat = _repeats_previous(
        data, starts, lengths + window_bytes - 1, ~changes(anchors) & ~changes(rows)
    )
    keep_indices = np.flatnonzero(changes(is_repeat) | ~is_repeat)
    starts -= offsets[rows]
    return WindowRuns(
        rows[keep_indices],
        starts[keep_indices],
        np.add.reduceat(lengths, keep_indices),
        anchors[keep_indices],
        is_repeat[keep_indices],
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _repeats_previous(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, is_candidate: np.ndarray
) -> np.ndarray:
    """Return a mask of the candidate spans whose bytes also occur at the previous span's start offset."""
    periods = np.diff(starts, prepend=0)
    is_repeat = np.zeros(len(starts), bool)
    for period in np.unique(periods[is_candidate]):
        spans = np.flatnonzero(is_candidate & (periods == period))
        mismatches = offsets_of(data[period:] != data[:-period])
        previous_starts = starts[spans] - period
        is_repeat[spans] = (
            mismatches[previous_starts + sizes[spans]] == mismatches[previous_starts]
        )
    return is_repeat
