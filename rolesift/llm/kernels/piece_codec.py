"""Encode and decode batches of texts with a SentencePiece BPE vocabulary."""

from __future__ import annotations

import re
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rolesift.llm.kernels.batches import (
    as_bytes,
    list_array,
    offsets,
    concat_ranges,
    struct_array,
)
from rolesift.llm.kernels.piece_merges import TOMBSTONE, MergeRules, pair_keys

# Piece types, as numbered in a SentencePiece model file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
SPACE_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "

_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class Piece(NamedTuple):
    text: str
    score: float
    kind: int

    def surface(self) -> bytes:
        """Return the bytes that this piece decodes to."""
        if self.kind == BYTE:
            return bytes([int(self.text[1:-1], 16)])
        return {
            NORMAL: self.text.replace(SPACE_MARKER, " "),
            UNKNOWN: UNKNOWN_TEXT,
            CONTROL: "",
        }[self.kind].encode()


class PieceCodec:
    """A table-based BPE tokenizer that uses byte fallback and prepends a space to each text."""

    def __init__(self, pieces: list[Piece], begin_id: int, end_id: int):
        self.begin_id, self.end_id = begin_id, end_id
        self.kinds = np.array([piece.kind for piece in pieces], np.uint8)
        surfaces = [piece.surface() for piece in pieces]
        self.surfaces = np.frombuffer(b"".join(surfaces), np.uint8)
        self.surface_bounds = offsets([len(surface) for surface in surfaces])
        self.byte_ids = np.array(
            sorted(np.flatnonzero(self.kinds == BYTE), key=surfaces.__getitem__),
            np.int32,
        )

        vocab = {
            surfaces[id_].decode(): id_
            for id_ in np.flatnonzero(self.kinds == NORMAL).tolist()
        }
        if (
            any(" " in text.lstrip(" ") for text in vocab)
            or not set("".join(vocab)) <= vocab.keys()
        ):
            raise ValueError(
                "Pieces must not span words, and each of their characters must be a piece."
            )
        characters = sorted(text for text in vocab if len(text) == 1)
        self.character_ids = np.full(ord(characters[-1]) + 2, TOMBSTONE, np.int32)
        self.character_ids[[ord(text) for text in characters]] = [
            vocab[text] for text in characters
        ]
        bigrams = np.array(
            [
                (vocab[a], vocab[b])
                for a, b in {pair for text in vocab for pair in pairwise(text)}
            ]
        )
        self.neighbours = np.sort(pair_keys(*bigrams.T))

        _, ranks = np.unique([-piece.score for piece in pieces], return_inverse=True)
        rules = [
            (vocab[text[:split]], vocab[text[split:]], id_, ranks[id_])
            for text, id_ in vocab.items()
            for split in range(1, len(text))
            if text[:split] in vocab and text[split:] in vocab
        ]
        self.merges = MergeRules(np.array(rules))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids between BOS and EOS. Each distinct word in the batch is encoded only once."""
        prefixed = [
            (
                (" " + _decode_utf8_lossy(text).replace(SPACE_MARKER, " ")).encode()
                if text
                else b""
            )
            for text in as_bytes(texts)
        ]
        data = b"".join(prefixed)
        text_bounds = offsets([len(text) for text in prefixed])
        is_space = np.frombuffer(data, np.uint8) == ord(" ")
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_word_start[text_bounds] = True
        word_bounds = np.flatnonzero(is_word_start)
        words = _pack_binary_array(data, word_bounds).dictionary_encode()

        tokens, token_bounds = self._encode_words(words.dictionary)
        word_idx = words.indices.to_numpy()
        lengths = np.diff(token_bounds)[word_idx]
        bounds = offsets(lengths)[np.searchsorted(word_bounds, text_bounds)]
        special_ids = np.tile([self.begin_id, self.end_id], len(texts))
        ids = np.insert(
            tokens[concat_ranges(token_bounds[word_idx], lengths)],
            np.repeat(bounds, 2)[1:-1],
            special_ids,
        )
        return list_array(ids, bounds + 2 * np.arange(len(bounds)))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
        if len(flat_ids) and not 0 <= flat_ids.min() <= flat_ids.max() < len(
            self.kinds
        ):
            raise ValueError("An id is null or outside the vocabulary.")
        is_content = self.kinds[flat_ids] != CONTROL
        ids = flat_ids[is_content]
        # A control token terminates a UTF-8 sequence, so a continuation byte right after it is invalid.
        after_control = np.flatnonzero(~np.roll(is_content, 1)[is_content])
        ids[after_control[np.isin(ids[after_control], self.byte_ids[0x80:0xC0])]] = (
            self.byte_ids[0xFF]
        )
        id_bounds = offsets(is_content)[
            offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        data, byte_bounds = _unpack_binary_array(
            _pack_binary_array(self.surfaces, self.surface_bounds).take(ids)
        )
        texts = [
            _decode_utf8_lossy(data[start:stop])
            for start, stop in pairwise(byte_bounds[id_bounds].tolist())
        ]
        # The prefix space added by encoding is always part of a normal piece, never a byte fallback token.
        first_is_normal = np.append(self.kinds[ids], CONTROL)[id_bounds[:-1]] == NORMAL
        texts = [
            text.removeprefix(" ") if is_normal else text
            for text, is_normal in zip(texts, first_is_normal)
        ]
        return pa.array(texts, pa.string())

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's token ``ids``, ``packed_ids`` (little-endian 32-bit integers) and ``decoded`` text."""
        ids = self.encode(texts)
        packed = _pack_binary_array(
            ids.values.to_numpy().astype("<u4"),
            4 * ids.offsets.to_numpy().astype(np.int64),
        )
        return struct_array(
            ids=ids, packed_ids=packed.cast(pa.binary()), decoded=self.decode(ids)
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated tokens of all words and each word's offset into them."""
        text, word_bounds = _unpack_binary_array(words)
        data = np.frombuffer(text, np.uint8)
        is_lead_byte = data & 0xC0 != 0x80
        code_points = np.frombuffer(text.decode().encode("utf-32-le"), "<u4")
        char_ids = self.character_ids.take(code_points, mode="clip")[
            np.cumsum(is_lead_byte) - 1
        ]
        # In-vocabulary characters map to one symbol; all others fall back to one symbol per byte.
        is_symbol = is_lead_byte | (char_ids == TOMBSTONE)
        symbols = np.where(char_ids == TOMBSTONE, self.byte_ids[data], char_ids)[
            is_symbol
        ]
        word_bounds = offsets(is_symbol)[word_bounds]

        # No merge can cross a bigram that occurs in no piece. Splitting there keeps segments short in unspaced text.
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_known_bigram = pc.is_in(
            pair_keys(symbols[:-1], symbols[1:]), pa.array(self.neighbours)
        )
        is_boundary[1:-1] = ~is_known_bigram.to_numpy(zero_copy_only=False)
        is_boundary[word_bounds] = True
        tokens = self.merges.apply(symbols, np.diff(np.flatnonzero(is_boundary)))
        return tokens[tokens != TOMBSTONE], offsets(tokens != TOMBSTONE)[word_bounds]


def _decode_utf8_lossy(data: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with one U+FFFD."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))


def _pack_binary_array(data: bytes | np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )


def _unpack_binary_array(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the data and offsets, inverting ``_pack_binary_array``. The array must not be a slice of another."""
    bounds = offsets(pc.binary_length(values).to_numpy())
    return values.buffers()[2][: bounds[-1]].to_pybytes() if bounds[-1] else b"", bounds
