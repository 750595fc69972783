"""Batch SentencePiece encoding with source byte offsets, and decoding of token ids back to text."""

from collections.abc import Iterator
from contextlib import suppress
from functools import cached_property
from io import BytesIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from starloom.llm.kernels.character_map import (
    SPACE,
    SPACE_MARK,
    CharacterMap,
    Normaliser,
)
from starloom.llm.kernels.ragged import flat_bytes, offsets_of, to_binary

# Field numbers and enum values from the SentencePiece model protobuf.
_PIECE = 1
_TRAINER = 2
_NORMALISER = 3
_DENORMALISER = 5
_SPELLING, _PIECE_TYPE = 1, 3
_NORMAL, _USER_DEFINED, _BYTE = 1, 4, 6
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5
_BYTE_PAIR = 2

# Append to a serialised model to disable its normaliser: no character map, dummy prefix or whitespace removal.
_NO_NORMALISATION = bytes(
    [
        _NORMALISER << 3 | 2,
        6,
        _CHARACTER_MAP << 3 | 2,
        0,
        _DUMMY_PREFIX << 3,
        0,
        _REMOVE_EXTRA_SPACES << 3,
        0,
    ]
)

_MARK = SPACE_MARK.decode()


class PieceCodec:
    """SentencePiece codec that normalises text, tokenises it and maps each token back to its source offsets."""

    def __init__(self, model: bytes):
        self._model = model
        specs = dict(_fields(model))
        trainer, normaliser, denormaliser = (
            dict(_fields(specs.get(field, b"")))
            for field in (_TRAINER, _NORMALISER, _DENORMALISER)
        )
        compiled_map = normaliser.get(_CHARACTER_MAP, b"")
        pieces = [
            dict(_fields(value)) for field, value in _fields(model) if field == _PIECE
        ]
        piece_types = np.array([piece.get(_PIECE_TYPE, _NORMAL) for piece in pieces])
        if trainer.get(_SPACE_AS_SUFFIX) or not normaliser.get(_ESCAPE_SPACES, 1):
            raise ValueError(
                "only models that mark a space at the start of the next word are supported"
            )
        if compiled_map and _USER_DEFINED in piece_types:
            raise ValueError(
                "models that exempt user-defined symbols from a character map are not supported"
            )

        self._normalise = Normaliser(
            CharacterMap(compiled_map),
            bool(normaliser.get(_DUMMY_PREFIX, 1)),
            bool(normaliser.get(_REMOVE_EXTRA_SPACES, 1)),
        )
        surfaces = [
            (
                bytes([int(piece[_SPELLING][1:-1], 16)])
                if kind == _BYTE
                else piece[_SPELLING].replace(SPACE_MARK, b" ")
            )
            for piece, kind in zip(pieces, piece_types, strict=True)
        ]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._sizes = np.array([len(surface) for surface in surfaces], np.int32)
        self._is_byte = piece_types == _BYTE
        self._opens_word = (
            np.array([surface.startswith(b" ") for surface in surfaces])
            & ~self._is_byte
        )
        self._is_literal = np.isin(piece_types, [_NORMAL, _USER_DEFINED, _BYTE]) & (
            not denormaliser.get(_CHARACTER_MAP)
        )
        self._merges_within_words = trainer.get(_MODEL_TYPE) == _BYTE_PAIR and all(
            b" " not in surface.lstrip(b" ") for surface in surfaces
        )

    @cached_property
    def _splitter(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model + _NO_NORMALISATION)

    @cached_property
    def _decoder(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    def encode(self, texts: pa.Array) -> pa.StructArray:
        """Return ``ids`` and ``offsets`` per text. Token ``i`` spans bytes ``offsets[i]`` to ``offsets[i + 1]``."""
        data, source_offsets = flat_bytes(texts)
        normalised = self._normalise(data, source_offsets)

        # If tokens never cross word boundaries, each distinct word only needs to be tokenised once.
        is_boundary = np.zeros(len(normalised.data) + 1, bool)
        if self._merges_within_words:
            is_boundary[1:-1] = (normalised.data[1:] == SPACE) & (
                normalised.data[:-1] != SPACE
            )
        is_boundary[normalised.offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary(normalised.data, word_offsets).dictionary_encode()
        token_ids, token_lengths = self._split(words.dictionary.to_pylist())

        ids_per_word = token_ids.take(words.indices)
        row_offsets = ids_per_word.offsets.to_numpy()[
            np.searchsorted(word_offsets, normalised.offsets)
        ]
        starts = normalised.sources[
            offsets_of(token_lengths.take(words.indices).values.to_numpy())[:-1]
        ]
        offsets = np.insert(starts, row_offsets[1:], normalised.ends)
        offsets -= np.repeat(
            source_offsets[:-1].astype(np.int32), np.diff(row_offsets) + 1
        )
        ids = pa.ListArray.from_arrays(row_offsets, ids_per_word.values)
        return pa.StructArray.from_arrays(
            [
                ids,
                pa.ListArray.from_arrays(
                    row_offsets + np.arange(len(row_offsets)), offsets
                ),
            ],
            ["ids", "offsets"],
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to a string."""
        ids = pc.list_flatten(id_lists).to_numpy()
        row_offsets = offsets_of(pc.list_value_length(id_lists).to_numpy())
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._sizes):
            raise ValueError(f"ids must lie between 0 and {len(self._sizes) - 1}")
        if (
            len(ids)
            and self._is_literal[ids].all()
            and not self._normalise.removes_extra_spaces
        ):
            data, token_offsets = flat_bytes(self._surfaces.take(ids))
            texts = to_binary(data, token_offsets[row_offsets])
            if self._normalise.adds_leading_space:
                has_dummy_prefix = self._opens_word[
                    ids.take(row_offsets[:-1], mode="clip")
                ]
                texts = pc.if_else(
                    has_dummy_prefix, pc.binary_replace_slice(texts, 0, 1, b""), texts
                )
            with suppress(pa.ArrowInvalid):
                return texts.cast(pa.string())
        # Fall back to SentencePiece for special cases such as control ids, unknown tokens and invalid UTF-8 bytes.
        return pa.array(
            [self._decoder.decode(row) for row in id_lists.to_pylist()], pa.string()
        )

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        """Return the fields of :meth:`encode` plus ``decoded``, the text reconstructed from the ids."""
        ids, offsets = self.encode(texts).flatten()
        return pa.StructArray.from_arrays(
            [ids, offsets, self.decode(ids)], ["ids", "offsets", "decoded"]
        )

    def _split(self, words: list[bytes]) -> tuple[pa.ListArray, pa.ListArray]:
        """Tokenise each normalised word and return its token ids and their lengths in bytes."""
        ids = pa.array(
            self._splitter.encode(words, num_threads=1), pa.list_(pa.int32())
        )
        lengths = self._sizes[ids.values.to_numpy()]
        unk_idx = np.flatnonzero(ids.values.to_numpy() == self._splitter.unk_id())
        if len(unk_idx):
            unk_tokens = pa.array(
                self._splitter.encode(words, out_type=str, num_threads=1)
            ).values.take(unk_idx)
            lengths[unk_idx] = pc.binary_length(
                pc.replace_substring(unk_tokens, _MARK, " ")
            )
        return ids, pa.ListArray.from_arrays(ids.offsets, lengths)


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            yield field_number, _read_varint(stream)
        else:
            yield field_number, stream.read(
                {1: 8, 5: 4}.get(wire_type) or _read_varint(stream)
            )


def _read_varint(stream: BytesIO) -> int:
    (byte,) = stream.read(1)
    return byte if byte < 0x80 else byte & 0x7F | _read_varint(stream) << 7
