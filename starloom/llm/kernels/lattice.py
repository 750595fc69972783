"""Deobfuscate leetspeak, letter spacing and repetition using Viterbi decoding with a character language model.

The input is modelled as plain text passed through a noisy channel. Each observed character has a few weighted candidate
decodings, which form a lattice, and the output is the path with the lowest combined channel and language model cost.
No pruning is needed: a character has at most six candidates, so the state space stays small. Text with no sign of
obfuscation is not decoded.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.kernels.hashing import word_spans
from starloom.llm.kernels.ragged import flat_bytes, offsets_of, concat_ranges, to_binary

ORDER = 4
N_SYMBOLS = 32

# Maps each leetspeak character to the letters it can represent.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
SEPARATORS = b" .-_*/"

# These are too common at the end of a word to indicate obfuscation there.
_TRAILING_PUNCTUATION = b"!|+*"

# A run of this many asterisks is treated as decoration rather than masked vowels.
_ASTERISK_RUN = b"****"

# Channel costs, as negative natural log probabilities. Double letters are usually legitimate; triples rarely are.
_STAND_IN = 2.0
_DOUBLING = 4.0
_STRETCHING = 0.5
_SPACER = 1.0
_PUNCTUATION = 3.0

_PASSAGE_CACHE_SIZE = 2**15

# The model's alphabet: a word boundary, a to z, one symbol for all digits, and four classes of non-ASCII letters.
_BREAK = 0
_DIGIT = 27
_OTHER_LETTER = 28
_SILENT = N_SYMBOLS
_BYTE_TO_SYMBOL = np.zeros(256, np.uint8)
_BYTE_TO_SYMBOL[ord("a") : ord("z") + 1] = np.arange(1, 27)
_BYTE_TO_SYMBOL[ord("0") : ord("9") + 1] = _DIGIT
_BYTE_TO_SYMBOL[0x80:0xC0] = _OTHER_LETTER + np.arange(0x40) % 4
_BYTE_TO_SYMBOL[0xC0:] = _SILENT


def normalise_text(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace non-ASCII characters other than letters and combining marks with spaces."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM]", " ")


def in_word(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes in normalised text that belong to a letter or digit."""
    return _BYTE_TO_SYMBOL.take(data) != _BREAK


def count_character_ngrams(texts: pa.Array) -> np.ndarray:
    """Count the n-grams of :data:`ORDER` symbols within words, including the surrounding word boundaries.

    Spans that look obfuscated are treated as boundaries, so that the model does not learn them as normal text.
    """
    data, offsets = flat_bytes(normalise_text(texts))
    symbols, (starts, ends) = _BYTE_TO_SYMBOL.take(data), _find_obfuscated_spans(
        data, offsets
    )
    symbols[concat_ranges(starts, ends - starts)] = _BREAK
    symbols = np.insert(symbols, offsets, _BREAK)
    symbols = symbols[symbols != _SILENT]
    symbols = np.pad(
        symbols[1:][(symbols[1:] != _BREAK) | (symbols[:-1] != _BREAK)], (ORDER - 1, 0)
    )
    ngrams = symbols[ORDER - 1 :].astype(np.int32)
    in_same_word = True
    for lag in range(1, ORDER):
        lagged_symbols = symbols[ORDER - 1 - lag : -lag] * in_same_word
        ngrams += lagged_symbols * np.int32(N_SYMBOLS**lag)
        in_same_word = lagged_symbols != _BREAK
    return np.bincount(ngrams, minlength=N_SYMBOLS**ORDER)


def character_costs(counts: np.ndarray) -> np.ndarray:
    """Compute ``-log P(last symbol | context)`` for each n-gram, with Witten-Bell smoothing."""
    probabilities = np.full(N_SYMBOLS, 1 / N_SYMBOLS)
    for order in range(1, ORDER + 1):
        ngram_counts = counts.reshape(-1, *[N_SYMBOLS] * order).sum(axis=0)
        n_types = np.maximum(np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1)
        probabilities = (ngram_counts + n_types * probabilities) / (
            ngram_counts.sum(axis=-1, keepdims=True) + n_types
        )
    return -np.log(probabilities).astype(np.float32).ravel()


class Deobfuscator:
    """Decodes blocks of texts to their most likely plain text under the language model ``costs``."""

    def __init__(self, costs: np.ndarray):
        self._costs = memoryview(costs)
        self._readings = [_candidate_decodings(byte) for byte in range(256)]
        self._meaning = lru_cache(_PASSAGE_CACHE_SIZE)(self._best_path)

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = flat_bytes(normalise_text(texts))
        starts, ends = _find_obfuscated_spans(data, offsets)
        observed = data.tobytes()
        parts = []
        length_deltas = []
        previous_end = 0
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
            parts += [observed[previous_end:start], self._meaning(observed[start:end])]
            length_deltas.append(len(parts[-1]) - (end - start))
            previous_end = end
        decoded = np.frombuffer(b"".join([*parts, observed[previous_end:]]), np.uint8)
        shifts = offsets_of(np.array(length_deltas, np.int64))[
            np.searchsorted(starts, offsets)
        ]
        return to_binary(decoded, offsets + shifts).cast(pa.string())

    def _best_path(self, observed: bytes) -> bytes:
        """Return the lowest-cost decoding of ``observed`` using the Viterbi algorithm.

        Each state encodes the word's most recent symbols and maps to its best path: a cost and a linked list of output.
        """
        costs = self._costs
        n_states = N_SYMBOLS ** (ORDER - 1)
        paths = {_BREAK: (0.0, None)}
        for position, byte in enumerate(observed):
            may_be_separator = byte in SEPARATORS and _between_single_characters(
                observed, position
            )
            is_repeat = position > 0 and observed[position - 1] == byte
            repeat_cost = (
                _STRETCHING
                if bytes([byte] * 3) in observed[max(position - 2, 0) : position + 2]
                else _DOUBLING
            )
            candidates = self._readings[byte][
                : 1 if _in_asterisk_run(observed, position) else None
            ]
            transitions = []
            for state, (cost, output) in paths.items():
                if may_be_separator:
                    transitions.append((state, cost + _SPACER, output))
                for decoded_byte, symbol, channel_cost in candidates:
                    if symbol == _SILENT or symbol == state == _BREAK:
                        transitions.append(
                            (
                                state,
                                cost + channel_cost * (not is_repeat),
                                (output, decoded_byte),
                            )
                        )
                        continue
                    ngram = state * N_SYMBOLS + symbol
                    transitions.append(
                        (
                            symbol and ngram % n_states,
                            cost + channel_cost + costs[ngram],
                            (output, decoded_byte),
                        )
                    )
                    if symbol == state % N_SYMBOLS and symbol < _DIGIT:
                        transitions.append(
                            (
                                state,
                                cost + repeat_cost + channel_cost * (not is_repeat),
                                output,
                            )
                        )
            paths = {}
            for state, cost, output in transitions:
                if state not in paths or cost < paths[state][0]:
                    paths[state] = cost, output

        final_state = min(
            paths,
            key=lambda state: paths[state][0]
            + (state and costs[state * N_SYMBOLS + _BREAK]),
        )
        output = paths[final_state][1]
        reversed_output = bytearray()
        while output:
            output, decoded_byte = output
            reversed_output.append(decoded_byte)
        return bytes(reversed(reversed_output))


def _candidate_decodings(byte: int) -> list[tuple[int, int, float]]:
    """Return a (decoded byte, symbol, channel cost) tuple for each possible decoding of ``byte``."""
    symbol = int(_BYTE_TO_SYMBOL[byte])
    literal = (
        byte,
        symbol,
        _PUNCTUATION if symbol == _BREAK and byte != ord(" ") else 0.0,
    )
    letters = LEETSPEAK.get(chr(byte), "").encode()
    return [
        literal,
        *[(letter, int(_BYTE_TO_SYMBOL[letter]), _STAND_IN) for letter in letters],
    ]


def _in_asterisk_run(observed: bytes, position: int) -> bool:
    return (
        _ASTERISK_RUN
        in observed[
            max(position + 1 - len(_ASTERISK_RUN), 0) : position + len(_ASTERISK_RUN)
        ]
    )


def _between_single_characters(observed: bytes, position: int) -> bool:
    outer_neighbours = (
        observed[max(position - 2, 0) : max(position - 1, 0)],
        observed[position + 2 : position + 3],
    )
    return 0 < position < len(observed) - 1 and not any(
        neighbour.isalnum() for neighbour in outer_neighbours
    )


def _find_obfuscated_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of words that mix letters with leetspeak, are elongated, or are spaced out."""
    # Separate the texts with newlines so that patterns cannot match across text boundaries.
    shifts = np.arange(len(offsets))
    data = np.pad(np.insert(data, offsets, ord("\n")), (0, 6))

    def matches_any(characters: bytes) -> np.ndarray:
        return np.isin(np.arange(256), list(characters)).take(data)

    is_ascii_letter = (data >= ord("a")) & (data <= ord("z"))
    is_letter = is_ascii_letter | (data >= 0x80)
    is_leet = matches_any("".join(LEETSPEAK).encode())
    is_separator = matches_any(SEPARATORS)
    is_double = (data[1:] == data[:-1]) & is_ascii_letter[1:]
    leet_positions = np.flatnonzero(is_leet)
    ends_word = is_letter[leet_positions - 1] & ~np.isin(
        data[leet_positions], list(_TRAILING_PUNCTUATION)
    )
    mixed = leet_positions[is_letter[leet_positions + 1] | ends_word]
    elongated = np.flatnonzero(
        is_double[:-4] & (is_double[1:-3] | is_double[2:-2] & is_double[4:])
    )
    is_word_char = (is_letter | is_leet) & ~is_separator
    is_isolated = is_word_char & ~np.roll(is_word_char, 1) & ~np.roll(is_word_char, -1)
    spaced = np.flatnonzero(
        is_isolated[:-4]
        & is_separator[1:-3]
        & is_isolated[2:-2]
        & is_separator[3:-1]
        & is_isolated[4:]
    )
    spaced = spaced[is_letter[spaced] | is_letter[spaced + 2] | is_letter[spaced + 4]]

    in_span = data > ord(" ")
    in_span[spaced + 1] = in_span[spaced + 3] = True
    starts, ends = word_spans(in_span, offsets + shifts)
    span_indices = np.unique(
        np.searchsorted(starts, np.concatenate([mixed, elongated, spaced]), "right") - 1
    )
    n_newlines = np.searchsorted(offsets + shifts, starts[span_indices])
    return starts[span_indices] - n_newlines, ends[span_indices] - n_newlines
