"""SentencePiece text normalisation that tracks the source offset of every normalised byte."""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from starloom.llm.kernels.ragged import changes, offsets_of, list_indices, concat_ranges

SPACE = ord(" ")

# The vocabulary's symbol for a space. It is also treated as a space in input text.
SPACE_MARK = "▁".encode()


class AlignedTexts(NamedTuple):
    """Concatenated texts, with each byte mapped to the start offset of its source character.

    ``ends`` holds the source end offset of each text's last character. ``is_blank`` flags the source bytes
    that produce either no output or a single space.
    """

    data: np.ndarray
    offsets: np.ndarray
    sources: np.ndarray
    ends: np.ndarray
    is_blank: np.ndarray

    def only(self, keep_mask: np.ndarray) -> Self:
        """Return a copy containing only the bytes selected by ``keep_mask``."""
        return self._replace(
            data=self.data[keep_mask],
            offsets=offsets_of(keep_mask)[self.offsets],
            sources=self.sources[keep_mask],
        )


class CharacterMap:
    """A compiled character map: a double-array trie of byte strings, followed by their null-terminated replacements."""

    def __init__(self, compiled: bytes):
        trie_bytes = int.from_bytes(compiled[:4], "little")
        self._units = np.frombuffer(compiled[4 : 4 + trie_bytes], "<u4").astype(
            np.int64
        )
        self._replacements = np.frombuffer(compiled[4 + trie_bytes :], np.uint8)
        self._terminators = np.flatnonzero(self._replacements == 0)

    def apply(self, data: np.ndarray, offsets: np.ndarray) -> AlignedTexts:
        """Replace leftmost-longest matches from the map and copy unmatched characters unchanged."""
        is_char_start = (data & 0xC0) != 0x80
        starts, ends, replacement_offsets = self._leftmost_longest(
            data, offsets, is_char_start
        )
        sources = np.maximum.accumulate(
            np.arange(len(data), dtype=np.int32) * is_char_start
        )
        if not len(starts):
            return AlignedTexts(data, offsets, sources, offsets[1:], data == SPACE)

        sizes = np.ones(len(data), np.int64)
        read_offsets = np.arange(len(data))
        is_blank = data == SPACE
        matched = concat_ranges(starts, ends - starts)
        sizes[matched], is_blank[matched] = 0, True
        sizes[starts] = (
            self._terminators[np.searchsorted(self._terminators, replacement_offsets)]
            - replacement_offsets
        )
        is_blank[starts] = (sizes[starts] == 1) & (
            self._replacements[replacement_offsets] == SPACE
        )
        read_offsets[starts] = len(data) + replacement_offsets
        replaced = np.concatenate([data, self._replacements])[
            concat_ranges(read_offsets, sizes)
        ]
        return AlignedTexts(
            replaced,
            offsets_of(sizes)[offsets],
            np.repeat(sources, sizes),
            offsets[1:],
            is_blank,
        )

    def _leftmost_longest(
        self, data: np.ndarray, offsets: np.ndarray, is_char_start: np.ndarray
    ) -> np.ndarray:
        """Return each match's start, end and replacement offset, traversing the trie from all characters at once."""
        if not len(self._units):
            return np.zeros((3, 0), np.int64)
        starts = np.flatnonzero(is_char_start)
        text_ends = offsets[np.searchsorted(offsets, starts, "right")]
        ends = starts.copy()
        replacement_offsets = np.zeros_like(starts)
        active = np.arange(len(starts))
        positions = starts
        nodes = np.full(len(starts), _child_offsets(self._units[0]))
        while len(active):
            labels = data[np.minimum(positions, len(data) - 1)]
            units = self._units[nodes ^ labels]
            has_transition = (
                (units & 0x800000FF == labels)
                & (labels > 0)
                & (positions < text_ends[active])
            )
            active = active[has_transition]
            positions = positions[has_transition] + 1
            units = units[has_transition]
            nodes = (nodes ^ labels)[has_transition] ^ _child_offsets(units)
            has_leaf = units & 0x100 > 0
            ends[active[has_leaf]] = positions[has_leaf]
            replacement_offsets[active[has_leaf]] = (
                self._units[nodes[has_leaf]] & 0x7FFFFFFF
            )

        matches, previous_end = [], 0
        for match in np.column_stack([starts, ends, replacement_offsets])[
            ends > starts
        ].tolist():
            if match[0] >= previous_end:
                matches.append(match)
                previous_end = match[1]
        return np.array(matches, np.int64).reshape(-1, 3).T


@dataclass(frozen=True)
class Normaliser:
    """Applies a model's character map and whitespace rules. Spaces in the output represent :data:`SPACE_MARK`."""

    characters: CharacterMap
    adds_leading_space: bool
    removes_extra_spaces: bool

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> AlignedTexts:
        texts = self.characters.apply(data, offsets)
        has_content = np.diff(offsets) > 0
        source_starts = offsets[:-1]
        if self.removes_extra_spaces:
            texts = _strip_trailing_spaces(
                _replace_space_marks(_collapse_repeated_spaces(texts))
            )
            has_content = np.diff(texts.offsets) > 0
            non_blank_positions = np.append(np.flatnonzero(~texts.is_blank), len(data))
            source_starts = non_blank_positions[
                np.searchsorted(non_blank_positions, source_starts)
            ]
        else:
            texts = _replace_space_marks(texts)
        if not self.adds_leading_space:
            return texts
        insert_positions = texts.offsets[:-1][has_content]
        return texts._replace(
            data=np.insert(texts.data, insert_positions, SPACE),
            offsets=texts.offsets + offsets_of(has_content),
            sources=np.insert(
                texts.sources, insert_positions, source_starts[has_content]
            ),
        )


def _child_offsets(units: np.ndarray) -> np.ndarray:
    return (units >> 10) << ((units & 0x200) >> 6)


def _replace_space_marks(texts: AlignedTexts) -> AlignedTexts:
    marks = np.flatnonzero(texts.data[:-2] == SPACE_MARK[0])
    marks = marks[
        (texts.data[marks + 1] == SPACE_MARK[1])
        & (texts.data[marks + 2] == SPACE_MARK[2])
    ]
    if not len(marks):
        return texts
    data = texts.data.copy()
    keep_mask = np.ones(len(texts.data), bool)
    data[marks] = SPACE
    keep_mask[marks + 1] = keep_mask[marks + 2] = False
    return texts._replace(data=data).only(keep_mask)


def _collapse_repeated_spaces(texts: AlignedTexts) -> AlignedTexts:
    is_space = texts.data == SPACE
    return texts.only(
        ~(is_space & (np.roll(is_space, 1) | changes(list_indices(texts.offsets))))
    )


def _strip_trailing_spaces(texts: AlignedTexts) -> AlignedTexts:
    positions = np.arange(len(texts.data))
    last_non_space_ends = np.append(
        0, np.maximum.accumulate((positions + 1) * (texts.data != SPACE))
    )
    trimmed_ends = np.maximum(
        last_non_space_ends[texts.offsets[1:]], texts.offsets[:-1]
    )
    source_ends = np.where(
        trimmed_ends < texts.offsets[1:],
        np.append(texts.sources, 0)[trimmed_ends],
        texts.ends,
    )
    return texts._replace(ends=source_ends).only(
        positions < trimmed_ends[list_indices(texts.offsets)]
    )
