"""An r-index: a run-length encoded Burrows-Wheeler transform (BWT) with suffix array samples at run boundaries.

Matching statistics are computed by LF mapping, jumping to a sampled run boundary on a mismatch (Bannai, Gagie and I,
2020; Boucher et al., 2021). One index holds many small collections, each identified by a tag. Thousands of patterns
are queried as a batch, so every step is vectorised.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from starloom.llm.kernels.ragged import changes, flat_bytes, offsets_of

# Bytes are encoded as value + 1. Texts end with the sentinel 0, and patterns with a sentinel that occurs in no text.
_SYMBOL_BITS = 9
_TEXT_END, _PATTERN_END = 0, 257

_ROW_BITS = 32
_SHORT_MATCH = 8


class RunIndex:
    """An r-index over a few megabytes of short ``texts``. ``tags`` are their collection ids, in ascending order."""

    def __init__(self, texts: pa.Array, tags: np.ndarray):
        self._text, offsets = _encode_symbols(texts, _TEXT_END)
        lengths = np.diff(offsets)
        suffixes = _suffix_array(
            self._text,
            np.repeat(np.maximum.accumulate(offsets[:-1] * changes(tags)), lengths),
        )
        bwt = (
            np.repeat(tags.astype(np.int32) << _SYMBOL_BITS, lengths)
            | self._text[suffixes - 1]
        )

        is_run_start = changes(bwt)
        self._run_bits = np.packbits(
            np.pad(is_run_start, (0, -len(is_run_start) % 64)), bitorder="little"
        ).view("<u8")
        self._runs_before = offsets_of(np.bitwise_count(self._run_bits)) - 1
        self._bounds = np.append(np.flatnonzero(is_run_start), len(bwt))
        self._heads = bwt[self._bounds[:-1]]
        self._first_sample, self._last_sample = (
            suffixes[self._bounds[:-1]],
            suffixes[self._bounds[1:] - 1],
        )

        # Runs sorted by symbol map to consecutive rows under the LF mapping.
        self._by_symbol = np.sort(
            self._heads.astype(np.int64) << _ROW_BITS | np.arange(self.n_runs)
        )
        runs = self._by_symbol & (2**_ROW_BITS - 1)
        self._shifts = -self._bounds[:-1]
        self._shifts[runs] += offsets_of(np.diff(self._bounds)[runs])[:-1]

    @property
    def n_runs(self) -> int:
        """The number of runs in the BWT. Duplicate content within a collection adds very few runs."""
        return len(self._heads)

    def matching_statistics(
        self, patterns: pa.Array, tags: np.ndarray, min_length: int = 0
    ) -> np.ndarray:
        """Return the longest match length at each pattern position, searching texts with the pattern's tag.

        Entry ``[p, i]`` is the length in bytes of the match starting at byte ``i`` of pattern ``p``. Once a pattern
        can no longer yield a match of ``min_length`` bytes, its search stops early and its remaining entries are 0.
        """
        symbols, offsets = _encode_symbols(patterns, _PATTERN_END)
        width = int(np.diff(offsets).max()) + _SHORT_MATCH
        text_windows = _sliding_windows(self._text, width)
        pattern_windows = _sliding_windows(symbols, width)
        lengths = np.zeros(len(symbols), np.int32)

        starts, pos, tags = (
            offsets[:-1],
            offsets[1:] - 1,
            tags.astype(np.int32) << _SYMBOL_BITS,
        )
        rows, n_matched = np.zeros(len(starts), np.int64), np.zeros(
            len(starts), np.int32
        )
        while len(pos):
            pos -= 1
            targets = tags | symbols[pos]
            runs = self._run_at(rows)
            rows += self._shifts[runs]
            n_matched += 1
            (mismatches,) = (self._heads[runs] != targets).nonzero()
            if len(mismatches):
                lf_rows, samples, exists = self._nearest_run_ends(
                    runs[mismatches], targets[mismatches]
                )
                lcp = _common_prefix_length(
                    text_windows,
                    samples.ravel(),
                    pattern_windows,
                    np.tile(pos[mismatches] + 1, 2),
                )
                above, below = (lcp.reshape(2, -1) + 1) * exists
                rows[mismatches], n_matched[mismatches] = np.where(
                    above > below, *lf_rows
                ), np.maximum(above, below)
            lengths[pos] = n_matched

            (active,) = (
                pos - starts >= np.maximum(min_length - n_matched, 1)
            ).nonzero()
            if len(active) < len(pos):
                starts, pos, tags, rows, n_matched = (
                    arr[active] for arr in (starts, pos, tags, rows, n_matched)
                )
        return _sliding_windows(lengths, width)[offsets[:-1]] * (
            np.arange(width) < np.diff(offsets)[:, None]
        )

    def _run_at(self, rows: np.ndarray) -> np.ndarray:
        word_idx = rows >> 6
        return self._runs_before[word_idx] + np.bitwise_count(
            self._run_bits[word_idx] << (~rows & 63).view(np.uint64)
        )

    def _nearest_run_ends(
        self, runs: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the nearest rows above and below each run that hold its target symbol.

        Return their LF-mapped rows, their suffix array samples and a mask of which ones exist.
        """
        pos = self._by_symbol.searchsorted(targets.astype(np.int64) << _ROW_BITS | runs)
        nearest = self._by_symbol.take([pos - 1, pos], mode="clip")
        above, below = nearest & (2**_ROW_BITS - 1)
        lf_rows = np.array(
            [
                self._bounds[above + 1] - 1 + self._shifts[above],
                self._bounds[below] + self._shifts[below],
            ]
        )
        return (
            lf_rows,
            np.array([self._last_sample[above], self._first_sample[below]]),
            nearest >> _ROW_BITS == targets,
        )


def find_repeated_windows(
    chunks: pa.Array, groups: np.ndarray, window_size: int
) -> np.ndarray:
    """Return a mask of the ``window_size``-byte windows that also occur in an earlier chunk of the same group.

    Entry ``[p, i]`` refers to the window starting at byte ``i`` of chunk ``p``. Each group's chunks must be contiguous
    and in order.

    Chunks are first matched against the first chunk of their group. The rest are then compared as in a bottom-up
    merge sort, querying the later half of each block against an index of the earlier half. A chunk is pruned once all
    its windows are duplicates, because earlier chunks already cover them.
    """
    n_windows = np.diff(flat_bytes(chunks)[1]) - window_size + 1
    is_duplicate = np.zeros((len(chunks), n_windows.max()), bool)

    def mark_duplicates(
        active: np.ndarray, is_block_start: np.ndarray, is_later: np.ndarray
    ) -> np.ndarray:
        """Mark windows that later chunks repeat within each block. Return a mask of chunks with unmatched windows."""
        tags = np.cumsum(is_block_start)
        is_indexed = ~is_later & np.isin(tags, tags[is_later])
        is_query = is_later & np.isin(tags, tags[~is_later])
        if is_query.any():
            index = RunIndex(chunks.take(active[is_indexed]), tags[is_indexed])
            lengths = index.matching_statistics(
                chunks.take(active[is_query]), tags[is_query], window_size
            )
            is_match = lengths[:, : is_duplicate.shape[1]] >= window_size
            is_duplicate[active[is_query], : is_match.shape[1]] |= is_match
        return is_duplicate[active].sum(axis=1) < n_windows[active]

    is_first = changes(groups)
    active = np.flatnonzero(
        mark_duplicates(np.arange(len(chunks)), is_first, ~is_first) & ~is_first
    )
    pos = np.arange(len(active))
    ranks = pos - np.maximum.accumulate(pos * changes(groups[active]))
    while ranks.any():
        has_unmatched = mark_duplicates(
            active, changes(groups[active]) | changes(ranks >> 1), ranks & 1 == 1
        )
        active, ranks = active[has_unmatched], ranks[has_unmatched] >> 1
    return is_duplicate


def _encode_symbols(texts: pa.Array, sentinel: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flat_bytes(texts)
    return np.insert(data + np.uint16(1), offsets[1:], sentinel), offsets + np.arange(
        len(offsets)
    )


def _sliding_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Return a strided view whose row ``i`` is ``values[i : i + width]``, zero-padded at the end."""
    return sliding_window_view(np.pad(values, (0, width)), width)


def _suffix_array(text: np.ndarray, base_offsets: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, ordered by collection, then symbols up to the sentinel, then position.

    ``base_offsets`` holds the start of each position's collection. A suffix stays within its collection's rows, so
    its relative position can be packed into the low bits of its sort key, allowing a plain integer sort.
    """
    rows = np.arange(len(text))
    bits = int((rows - base_offsets).max()).bit_length()
    if len(text).bit_length() + 2 * bits > 63:
        raise ValueError("the texts are too large for one index")

    def sort_suffixes(
        keys: np.ndarray, suffixes: np.ndarray, base_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys <<= bits
        keys |= suffixes - base_offsets
        keys.sort()
        return (keys & (2**bits - 1)) + base_offsets, changes(keys >> bits)

    keys, in_text = np.cumsum(changes(base_offsets)), True
    depth = (63 - int(keys[-1]).bit_length() - bits) // _SYMBOL_BITS
    for next_symbols in _sliding_windows(text, depth)[: len(text)].T:
        symbols = next_symbols * in_text
        keys <<= _SYMBOL_BITS
        keys |= symbols
        in_text = symbols != _TEXT_END
    suffixes, is_bucket_start = sort_suffixes(keys, rows, base_offsets)
    is_bucket_start |= ~in_text[suffixes]

    order, rank = suffixes, np.empty_like(suffixes)
    while len(rows):
        rank[suffixes] = np.maximum.accumulate(rows * is_bucket_start)
        tied = np.flatnonzero(~(is_bucket_start & np.append(is_bucket_start[1:], True)))
        rows, suffixes, base_offsets = rows[tied], suffixes[tied], base_offsets[tied]
        suffixes, is_bucket_start = sort_suffixes(
            rank[suffixes] << bits | rank[suffixes + depth] - base_offsets,
            suffixes,
            base_offsets,
        )
        order[rows] = suffixes
        depth *= 2
    return order


def _common_prefix_length(
    text_windows: np.ndarray,
    text_pos: np.ndarray,
    pattern_windows: np.ndarray,
    pattern_pos: np.ndarray,
) -> np.ndarray:
    """Return the longest common prefix length for each pair of text and pattern positions.

    Most pairs differ within the first few symbols, so a short prefix is compared first.
    """
    is_equal = (
        text_windows[text_pos, :_SHORT_MATCH]
        == pattern_windows[pattern_pos, :_SHORT_MATCH]
    )
    lengths = is_equal.argmin(axis=1)
    (long_idx,) = ((lengths == 0) & is_equal[:, 0]).nonzero()
    lengths[long_idx] = (
        text_windows[text_pos[long_idx]] == pattern_windows[pattern_pos[long_idx]]
    ).argmin(axis=1)
    return lengths
