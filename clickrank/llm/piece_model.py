"""Parse the vocabulary and settings from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from io import BytesIO
from typing import NamedTuple, Self

# Field numbers and enum values from the public sentencepiece_model.proto.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_UNIGRAM, _BPE = 1, 2


class PieceKind(IntEnum):
    """SentencePiece token type."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry whose index in the vocabulary is its token ID."""

    text: str
    score: float
    kind: PieceKind


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and settings needed to encode and decode with a unigram or BPE model."""

    pieces: list[Piece]
    is_bpe: bool
    adds_prefix: bool
    squeezes_spaces: bool
    maps_characters: bool

    @classmethod
    def parse(cls, content: bytes) -> Self:
        """Parse a serialized model, rejecting models that do not segment by piece scores alone."""
        message = dict(_fields(content))
        trainer, normalizer = (
            dict(_fields(message.get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER)
        )
        pieces = [
            _parse_piece(value)
            for field_number, value in _fields(content)
            if field_number == _PIECES
        ]
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or trainer.get(_SPACE_AS_SUFFIX):
            raise ValueError(
                "only unigram and BPE models that mark the start of a word are supported"
            )
        if any(
            piece.kind in (PieceKind.USER_DEFINED, PieceKind.UNUSED) for piece in pieces
        ):
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )
        return cls(
            pieces,
            is_bpe=model_type == _BPE,
            adds_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
            squeezes_spaces=bool(normalizer.get(_SQUEEZE_SPACES, True)),
            maps_characters=bool(normalizer.get(_CHARACTER_MAP)),
        )


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_fields(message))
    [score] = struct.unpack("<f", fields.get(_PIECE_SCORE, bytes(4)))
    return Piece(
        fields[_PIECE_TEXT].decode(),
        score,
        PieceKind(fields.get(_PIECE_KIND, PieceKind.NORMAL)),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a serialized protobuf message."""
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
    [byte] = stream.read(1)
    return byte if byte < 128 else byte - 128 + 128 * _read_varint(stream)
