"""SentencePiece encoding and decoding using vectorised BPE merges.

The vocabulary is read from a model file and serialised with the tasks, so executors need neither the file nor the
sentencepiece library. Token ids and decoded text match that library's output. No shuffle is required.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column

from rolesift.llm.kernels.batches import make_arrow_udf
from rolesift.llm.kernels.piece_codec import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    Piece,
    PieceCodec,
)

# Protobuf field numbers in the SentencePiece model format.
PIECES = 1
TRAINER = 2
NORMALIZER = 3
DENORMALIZER = 5
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
BEGIN_ID, END_ID = 41, 42
# Model settings the codec requires, as (message, field number, default value, required value).
REQUIRED_SETTINGS = {
    "model_type=bpe": (TRAINER, 3, 1, 2),
    "treat_whitespace_as_suffix=false": (TRAINER, 24, 0, 0),
    "byte_fallback=true": (TRAINER, 35, 0, 1),
    "normalization_rule_name=identity": (NORMALIZER, 2, b"", b""),
    "add_dummy_prefix=true": (NORMALIZER, 3, 1, 1),
    "remove_extra_whitespaces=false": (NORMALIZER, 4, 1, 0),
    "escape_whitespaces=true": (NORMALIZER, 5, 1, 1),
    "no denormalization rules": (DENORMALIZER, 2, b"", b""),
}


@dataclass(frozen=True)
class Tokenizer:
    """Column functions that convert between text and token ids.

    They are row-wise, so extra columns, duplicate rows and empty DataFrames need no special handling. Texts and
    words are never truncated. Merges with equal scores are applied leftmost first.
    """

    codec: PieceCodec

    @classmethod
    def load(cls, model_file: str | Path) -> Tokenizer:
        """Load a local model file. Raise ``ValueError`` if it does not match ``REQUIRED_SETTINGS``."""
        fields = list(_fields(Path(model_file).read_bytes()))
        settings = {
            field_number: dict(_fields(message))
            for field_number, message in fields
            if field_number != PIECES
        }
        for name, (
            message,
            field_number,
            default,
            required,
        ) in REQUIRED_SETTINGS.items():
            if settings.get(message, {}).get(field_number, default) != required:
                raise ValueError(f"{model_file} was not made with {name}.")
        pieces = [
            _parse_piece(dict(_fields(message)))
            for field_number, message in fields
            if field_number == PIECES
        ]
        if not {piece.kind for piece in pieces} <= {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError(f"{model_file} has user-defined or unused pieces.")
        return cls(
            PieceCodec(
                pieces,
                settings[TRAINER].get(BEGIN_ID, 1),
                settings[TRAINER].get(END_ID, 2),
            )
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, adding BOS and EOS. Null or empty text produces only those two ids."""
        return make_arrow_udf(self.codec.encode, "array<int>")(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text (empty for a null array). A null or out-of-vocabulary id fails the job."""
        return make_arrow_udf(self.codec.decode, "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass to a struct of ``ids``, ``packed_ids`` (little-endian int32) and ``decoded``."""
        return make_arrow_udf(
            self.codec.round_trip, "ids array<int>, packed_ids binary, decoded string"
        )(text)


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(PIECE_SCORE, bytes(4)))
    return Piece(fields[PIECE_TEXT].decode(), score, fields.get(PIECE_KIND, NORMAL))


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialised protobuf message."""
    offset = 0
    while offset < len(message):
        key, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(key, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] >= 0x80:
        value = value | (message[offset] - 0x80) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
