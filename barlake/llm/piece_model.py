"""Parse SentencePiece protobuf model files."""

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"

# Protobuf enum values for piece types and model types.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_UNIGRAM, _BPE = 1, 2

# Protobuf field numbers for the model, piece, trainer spec and normaliser spec messages, in that order.
_PIECE = 1
_TRAINER = 2
_NORMALISER = 3
_DENORMALISER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary (``texts``, ``scores`` and ``kinds``, indexed by id) and its tokenizer settings."""

    texts: list[str]
    scores: list[float]
    kinds: list[int]
    is_bpe: bool
    has_byte_fallback: bool
    character_map: bytes
    adds_space: bool
    squeezes_spaces: bool
    unknown_surface: bytes


def read_piece_model(path: str | None = None) -> PieceModel:
    """Read a unigram or BPE model, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    Only the calling process needs access to the file. Raises ``ValueError`` if the model uses an unsupported
    feature that would produce incorrect results.
    """
    pieces = []
    settings = {_TRAINER: {}, _NORMALISER: {}, _DENORMALISER: {}}
    for field_number, message in _iter_protobuf_fields(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
    ):
        if field_number == _PIECE:
            pieces.append(dict(_iter_protobuf_fields(message)))
        elif field_number in settings:
            settings[field_number].update(_iter_protobuf_fields(message))
    trainer = settings[_TRAINER]
    normaliser = settings[_NORMALISER]
    kinds = [piece.get(_KIND, NORMAL) for piece in pieces]
    unsupported = {
        "a type other than unigram or BPE": trainer.get(_MODEL_TYPE, _UNIGRAM)
        not in (_UNIGRAM, _BPE),
        "unused pieces": UNUSED in kinds,
        "rules for rewriting decoded text": settings[_DENORMALISER].get(_CHARACTER_MAP),
        "spaces as suffixes or unescaped": trainer.get(_SPACE_AS_SUFFIX)
        or not normaliser.get(_ESCAPE_SPACES, 1),
    }
    if found := [feature for feature, present in unsupported.items() if present]:
        raise ValueError(f"This model cannot be used, as it has {' and '.join(found)}.")
    return PieceModel(
        texts=[piece[_TEXT].decode() for piece in pieces],
        scores=[
            struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces
        ],
        kinds=kinds,
        is_bpe=trainer.get(_MODEL_TYPE) == _BPE,
        has_byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
        character_map=normaliser.get(_CHARACTER_MAP, b""),
        adds_space=bool(normaliser.get(_DUMMY_PREFIX, 1)),
        squeezes_spaces=bool(normaliser.get(_REMOVE_EXTRA_SPACES, 1)),
        unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
