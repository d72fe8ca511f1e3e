"""Load the vocabulary of a SentencePiece BPE model file into flat lookup tables."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd

SPACE_MARK = "▁"

# Field numbers and enum values from the model's protobuf schema.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE = 2


class PieceTable:
    """A hash table from integer keys to piece ids with vectorized lookup. Missing keys map to -1."""

    def __init__(self, entries: dict[int, int]):
        self._keys = pd.Index(list(entries), np.int64)
        self._pieces = np.array([*entries.values(), -1])

    def __getitem__(self, keys: np.ndarray | list[int]) -> np.ndarray:
        return self._pieces[self._keys.get_indexer(keys)]


@dataclass(frozen=True, repr=False)
class PieceModel:
    """A BPE vocabulary, with the SentencePiece whitespace marker replaced by a plain space.

    A symbol is a piece id, or ``size`` plus the code point for an out-of-vocabulary character.
    The id -1 is the sentinel for a missing piece and has the lowest merge priority.
    """

    size: int
    dummy_prefix: bool
    characters: PieceTable
    pairs: PieceTable
    ranks: np.ndarray
    byte_pieces: np.ndarray
    surfaces: list[bytes]
    opening_surfaces: list[bytes]

    @classmethod
    def read(cls, path: str) -> "PieceModel":
        """Read a model file. It must be BPE with byte fallback, and must leave the text as it is."""
        model = _parse_protobuf_fields(Path(path).read_bytes())
        trainer = _parse_last_field_values(model[_TRAINER])
        normalizer = _parse_last_field_values(model[_NORMALIZER])
        pieces = [_parse_last_field_values([piece]) for piece in model[_PIECES]]
        texts = [piece[_TEXT].decode().replace(SPACE_MARK, " ") for piece in pieces]
        kinds = [piece.get(_KIND, _NORMAL) for piece in pieces]
        piece_to_id = {
            text: piece_id
            for piece_id, text in enumerate(texts)
            if kinds[piece_id] == _NORMAL
        }
        requirements = {
            "BPE with byte fallback": trainer.get(_MODEL_TYPE) == _BPE
            and trainer.get(_BYTE_FALLBACK),
            "no character map": not normalizer.get(_CHARACTER_MAP)
            and not any(model[_DENORMALIZER]),
            "all spaces kept": not normalizer.get(_SQUEEZE_SPACES, 1)
            and normalizer.get(_ESCAPE_SPACES, 1),
            "no user-defined or unused pieces": set(kinds)
            <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
            "spaces only at the start of pieces": not trainer.get(_SPACE_AS_SUFFIX)
            and all(" " not in text.lstrip(" ") for text in piece_to_id),
        }
        if unmet := [
            requirement for requirement, met in requirements.items() if not met
        ]:
            raise ValueError(f"{path} is not supported. It needs: {'; '.join(unmet)}.")

        symbols = {
            character: len(texts) + ord(character)
            for text in piece_to_id
            for character in text
        } | piece_to_id
        merges = {
            pair_key(symbols[text[:split]], symbols[text[split:]]): piece_id
            for text, piece_id in piece_to_id.items()
            for split in range(1, len(text))
            if text[:split] in symbols and text[split:] in symbols
        }
        scores = [
            struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces
        ]
        ranks = np.unique(-np.array([*scores, -np.inf]), return_inverse=True)[1]
        bytes_by_id = {
            piece_id: int(text[1:-1], 16)
            for piece_id, text in enumerate(texts)
            if kinds[piece_id] == _BYTE
        }
        special_surfaces = {
            _CONTROL: b"",
            _UNKNOWN: trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
        }
        surfaces = [
            (
                bytes([bytes_by_id[piece_id]])
                if kind == _BYTE
                else special_surfaces.get(kind, texts[piece_id].encode())
            )
            for piece_id, kind in enumerate(kinds)
        ]
        dummy_prefix = bool(normalizer.get(_DUMMY_PREFIX, 1))
        opening_surfaces = [
            surface.removeprefix(b" ") if dummy_prefix and kind == _NORMAL else surface
            for surface, kind in zip(surfaces, kinds, strict=True)
        ]
        characters = PieceTable(
            {
                ord(text): piece_id
                for text, piece_id in piece_to_id.items()
                if len(text) == 1
            }
        )
        byte_pieces = np.array(sorted(bytes_by_id, key=bytes_by_id.get))
        return cls(
            len(texts),
            dummy_prefix,
            characters,
            PieceTable(merges),
            ranks,
            byte_pieces,
            surfaces,
            opening_surfaces,
        )


def pair_key(left: int | np.ndarray, right: int | np.ndarray) -> int | np.ndarray:
    """Pack two adjacent symbols into a single integer key."""
    return left << 32 | right


def _parse_last_field_values(messages: list[bytes]) -> dict[int, int | bytes]:
    return {
        field_number: values[-1]
        for field_number, values in _parse_protobuf_fields(b"".join(messages)).items()
    }


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        fields[tag >> 3].append(value)
    return fields


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
