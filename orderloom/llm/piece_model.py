"""Parse the vocabulary and tokenizer settings from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from pathlib import Path

SPACE_MARK = "▁"


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


# Field numbers and enum values from the public sentencepiece_model.proto.
_PIECE = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_UNIGRAM, _BPE = 1, 2


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model, with pieces ordered by id and space markers replaced by plain spaces.

    ``normalizing_file`` holds the serialised model if it has a normalisation table (e.g. NFKC) and is empty otherwise.
    """

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    is_bpe: bool
    adds_leading_space: bool
    squeezes_spaces: bool
    unknown_surface: str
    normalizing_file: bytes

    @classmethod
    def read(cls, path: str | Path) -> "PieceModel":
        """Read a unigram or BPE model. Raise ``ValueError`` if it uses a feature the encoder does not support."""
        content = Path(path).read_bytes()
        fields = list(_iter_protobuf_fields(content))
        entries = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECE
        ]
        trainer, normalizer, denormalizer = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        kinds = [entry.get(_KIND, PieceType.NORMAL.value) for entry in entries]
        feature_checks = {
            "a word or character model": trainer.get(_MODEL_TYPE, _UNIGRAM)
            not in (_UNIGRAM, _BPE),
            "spaces as suffixes": trainer.get(_SPACE_AS_SUFFIX),
            "a table for decoded text": denormalizer.get(_CHARACTER_MAP),
            "user-defined or unused pieces": {PieceType.USER_DEFINED, PieceType.UNUSED}
            & set(kinds),
        }
        if unsupported := [
            feature for feature, required in feature_checks.items() if required
        ]:
            raise ValueError(
                f"{path} needs what is not supported: {', '.join(unsupported)}"
            )
        return cls(
            pieces=[
                entry[_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries
            ],
            scores=[
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
            ],
            kinds=kinds,
            is_bpe=trainer.get(_MODEL_TYPE) == _BPE,
            adds_leading_space=bool(normalizer.get(_DUMMY_PREFIX, True)),
            squeezes_spaces=bool(normalizer.get(_SQUEEZE_SPACES, True)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            normalizing_file=content if normalizer.get(_CHARACTER_MAP) else b"",
        )

    def ids(self, kind: PieceType) -> dict[str, int]:
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] == kind
        }

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each piece id."""
        return [
            self._surface(piece, kind) for piece, kind in zip(self.pieces, self.kinds)
        ]

    def _surface(self, piece: str, kind: int) -> bytes:
        if kind == PieceType.BYTE:
            return bytes([int(piece.strip("<>"), 16)])
        return (
            {PieceType.CONTROL: "", PieceType.UNKNOWN: self.unknown_surface}
            .get(kind, piece)
            .encode()
        )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) for each field of a protobuf message."""
    offset = 0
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
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
